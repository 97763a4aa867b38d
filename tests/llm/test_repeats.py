"""Removal of repeated passages and strings, against a direct search over all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pitchlab.llm.passages import remove_repeated_passages
from pitchlab.llm.substrings import remove_repeated_substrings


def expected(units: list, window: int) -> list[list]:
    """What stays of each sequence once repeated windows are gone."""
    seen = Counter(tuple(seq[i : i + window]) for seq in units for i in range(len(seq) - window + 1))
    kept = []
    for seq in units:
        gone = set()
        for i in range(len(seq) - window + 1):
            if seen[tuple(seq[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append([unit for i, unit in enumerate(seq) if i not in gone])
    return kept


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts that share passages of many lengths, with copies and near copies."""
    rng = random.Random(5)
    vocabulary = ["a", "be", "sea", "été", "tree", "x" * 9, "straße", "of", "the"]
    shared = [[rng.choice(vocabulary) for _ in range(n)] for n in (7, 8, 9, 15, 30, 60)]
    rows: list[str | None] = [None, "", " \n\t ", "one", "tick " * 50, "tick " * 9]
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            words += rng.choice(shared) + [rng.choice(vocabulary) for _ in range(rng.randrange(12))]
        rows.append(rng.choice([" ", "  ", "\n"]).join(words))
    near = rows[-1].split()
    near[len(near) // 2 :][:1] = ["changed"]
    return [*rows, rows[-1], rows[-1], rows[-2], " ".join(near)]


def test_passages_match_a_direct_search(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, kept string")
    found = {row.doc_id: row for row in remove_repeated_passages(docs, window=8).collect()}
    words = [(text or "").split() for text in texts]
    for i, kept in enumerate(expected(words, 8)):
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(words[i]), len(words[i]) - len(kept), " ".join(kept))


def test_substrings_match_a_direct_search(spark, texts):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, key int")
    found = {row.doc_id: row for row in remove_repeated_substrings(docs, length=40).collect()}
    data = [list((text or "").encode()) for text in texts]
    for i, kept in enumerate(expected(data, 40)):
        assert (found[i].n_bytes, found[i].n_removed, bytes(found[i].kept)) == (len(data[i]), len(data[i]) - len(kept), bytes(kept))


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "w " * 40), (1, "w " * 40), (1, None)], schema)
    assert sorted(row.n_removed for row in remove_repeated_passages(rows).collect()) == [0, 40, 40]
    assert remove_repeated_substrings(rows).count() == 3
