"""Benchmark items are found whole, reordered and changed, and only there."""

from __future__ import annotations

import random

import numpy as np

from pitchlab.llm.contamination import drop_contaminated, leaked_items, tiled_words
from pitchlab.llm.repeats import text_key


def test_tiling_takes_longest_stretches_once():
    item = np.arange(20, dtype=np.uint64)
    body = np.concatenate((item[10:20], [99], item[0:10], item[0:10])).astype(np.uint64)
    assert tiled_words(item, body, 5) == 20
    assert tiled_words(item, item[3:9], 5) == 6
    assert tiled_words(item, item[3:7], 5) == 0
    assert tiled_words(np.repeat(np.uint64(7), 12), np.repeat(np.uint64(7), 6), 5) == 6


def test_leaks(spark):
    rng = random.Random(1)
    word = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(word, k=24))) for i in range(6)] + [(6, "too short"), (7, None), (None, "x")]

    def filler(words: int) -> str:
        return " ".join(rng.choices(word, k=words))

    parts = items[1][1].split()
    docs = [
        (0, f"{filler(30)} {items[0][1].upper()}. {filler(900)}"),
        (1, " ".join([*parts[12:], "between", *parts[:12], filler(9)])),
        (2, f"{filler(40)} {' '.join(items[2][1].split()[:8])} {filler(40)}"),
        (3, filler(200)), (4, None), (5, ""), (6, "too short"), (0, items[3][1].replace(" ", ",\n")),
    ]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, item int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    keys = table.select(text_key().alias("key"), "doc_id")
    found = {(row.doc_id, row.item_id): row.coverage for row in leaked_items(table, benchmark).join(keys, "key").collect()}
    assert found == {(0, 0): 1.0, (1, 1): 1.0, (0, 3): 1.0}
    assert sorted(row.doc_id for row in drop_contaminated(table, benchmark).collect()) == [2, 3, 4, 5, 6]
    assert leaked_items(table, benchmark.limit(0)).count() == 0
    assert leaked_items(table.limit(0), benchmark).count() == 0
