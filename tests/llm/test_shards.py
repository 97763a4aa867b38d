"""Exact shard sizes, gapless slots and a uniform deal."""

from __future__ import annotations

import zlib
from collections import Counter

from pitchlab.llm import shards


def test_sizes_slots_and_rows(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_BLOCK", 20)
    rows = spark.range(0, 1003, numPartitions=7).selectExpr("if(id % 5 = 0, null, id) AS doc_id", "'s' AS shard")
    found = shards.shuffle_into_shards(rows, 8, seed=1).collect()
    sizes = Counter(row.shard for row in found)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(row.slot for row in found if row.shard == shard) == list(range(size))
    assert Counter(row.doc_id for row in found) == Counter(row.doc_id for row in rows.collect())


def test_every_partition_reaches_every_shard_evenly(spark):
    rows = spark.range(0, 8000, numPartitions=4)
    found = shards.shuffle_into_shards(rows, 4, seed=2).collect()
    cells = Counter((row.id // 2000, row.shard) for row in found)
    assert all(400 < count < 600 for count in cells.values()) and len(cells) == 16


def test_empty(spark):
    assert shards.shuffle_into_shards(spark.range(0), 3).columns == ["id", "shard", "slot"]
    assert shards.shuffle_into_shards(spark.range(0), 3).count() == 0


def test_whole_documents_are_dealt(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "é", "en"), (2, None, None)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    deal, dealt = shards.shuffle_into_shards, []

    def watched(rows, **options):
        dealt.append(deal(rows, **options))
        return dealt[-1]

    monkeypatch.setattr(shards, "shuffle_into_shards", watched)
    found = shards.sharded_documents_report(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in found) == [(1, 18, zlib.crc32("é".encode())), (2, 16, 0)]
    assert sorted((row.doc_id, row.text, row.lang) for row in dealt[0].collect()) == [(1, "é", "en"), (2, None, None)]
