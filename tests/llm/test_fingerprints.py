"""Fingerprints estimate how many word runs texts share, and treat odd texts as defined."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitchlab.llm.fingerprints import BINS, likeness, with_fingerprints


def runs(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))}


def test_likeness_is_close_to_the_share_of_common_runs(spark):
    draw = random.Random(8)
    pairs = []
    for at in range(400):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([6, 20, 60, 300, 2000]))]
        kept = draw.randrange(len(words) + 1)
        pairs.append((at, " ".join(words), " ".join(words[:kept] + [f"v{draw.randrange(5000)}" for _ in words[kept:]])))
    docs = spark.createDataFrame(pairs, "id long, text string, other string")
    found = with_fingerprints(with_fingerprints(docs), "other", "b").select("id", likeness(F.col("fingerprint"), F.col("b")).alias("near")).collect()
    errors = []
    for row in found:
        one, other = map(runs, pairs[row.id][1:])
        errors.append(row.near - len(one & other) / len(one | other))
    assert max(map(abs, errors)) < 0.25
    assert abs(sum(errors) / len(errors)) < 0.01 and sum(e * e for e in errors) / len(errors) < 0.055**2


def test_odd_texts(spark):
    texts = [None, "", " \n", "One two", "one\ttwo ", "one three", "long " * 300_000, "x" * 2_000_000, "One two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("fingerprint", F.lit(0))
    rows = with_fingerprints(docs)
    assert rows.columns == ["id", "text", "fingerprint"]
    found = [row.fingerprint for row in rows.orderBy("id").collect()]
    assert all(len(value) == BINS and int(value, 16) >= 0 for value in found)
    assert found[0] == found[1] == found[2] and found[3] == found[4] == found[8]
    assert len(set(found)) == 5
    near = rows.where("id = 3").select(likeness(F.col("fingerprint"), F.lit(found[5])), likeness(F.col("fingerprint"), F.lit(found[4]))).first()
    assert near[0] < 0.15 and near[1] == 1
    assert with_fingerprints(docs.limit(0)).isEmpty()
