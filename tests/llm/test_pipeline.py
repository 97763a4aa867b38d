"""The corpus pipeline on a small table with one document of each kind."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    word = ["the", "of", "reading", "longer", "house", "small"] + [f"{a}{b}n" for a in "bcdfghklm" for b in "aeiou"]

    def prose(words: int) -> str:
        return " ".join(rng.choices(word, k=words)) + "."

    item = prose(30)
    texts = [prose(200) for _ in range(30)]
    # Made up for the test: an invalid and a valid card number, noise, a copy and a leaked item.
    texts += [prose(80).replace(" ", "$$$ %%% "), texts[0], f"{prose(90)} {item} {prose(40)}", f"{prose(90)} 4111111111111111", None]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.dtypes == docs.dtypes
        docs = after
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert set(kept) == {*range(30), 33} and "4111111111111111" not in kept[33]
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)
