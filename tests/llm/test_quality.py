"""Quality measures against direct counts, and the verdict on plain faults."""

from __future__ import annotations

import random
import re
from collections import Counter

from pitchlab.llm.quality import judged, keep_good, measured, rule_accuracies


def direct(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdicts(spark):
    rng = random.Random(9)
    word = ["the", "of", "straße", "été", "reading", "a", "𝒳y", "longest"] + [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"]
    prose = [" ".join(rng.choices(word, k=rng.randrange(60, 300))) + "." for _ in range(40)]
    odd = [None, "", " \n\x0b", "one", "a b c", "a b c a b c", "x\nx\n\n \nx y", " a  a a a\ta b a"]
    bad = [text.replace(" ", "$$$ %%% ") for text in prose[:8]] + [text.upper().replace(" ", "!! ") for text in prose[8:16]]
    texts = [*prose, *odd, *bad, prose[0]]
    docs = spark.createDataFrame([(i, text, True) for i, text in enumerate(texts)], "doc_id long, text string, kept boolean")
    found = {row.doc_id: row for row in judged(measured(docs)).collect()}
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == direct(text), text
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
    assert {i for i, row in found.items() if row.kept} == {*range(40), len(texts) - 1}
    assert keep_good(docs).count() == 41 and keep_good(docs).columns == docs.columns
    assert judged(measured(docs.limit(0))).count() == 0


def test_a_rule_that_others_contradict_counts_less():
    sound, shaky = rule_accuracies({(-1, -1, 0): 50, (1, 1, 1): 500, (1, 1, -1): 300})[0][::2]
    assert sound > 0.9 and shaky <= sound


def test_sound_rules_outvote_an_unreliable_one(spark):
    """The rule on symbols faults every other document of a corpus about code, good or bad; the others agree with each other."""
    counts = ("n_words", "n_symbols", "n_repeat_words", "n_dup_lines", "n_capitals", "n_shouts", "n_plain")
    rows = [(at, at % 10 > 0, 100, 30 * (at % 2), 0, 0, *((0, 0, 95) if at % 10 else (40, 60, 10))) for at in range(1000)]
    found = judged(spark.createDataFrame(rows, f"id long, good boolean, {', '.join(f'{name} long' for name in counts)}")).collect()
    assert all(row.kept == row.good for row in found)


def test_held_out_labels(spark, data_dir):
    """The rules never see the labels; all labelled documents past the base limits are held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    rows = judged(measured(docs)).where("NOT base_failed").select("doc_id", "kept").join(labels.select("doc_id", "quality"), "doc_id").collect()
    assert len(rows) > 100
    assert sum(row.kept == (row.quality == 1) for row in rows) >= 0.98 * len(rows)
