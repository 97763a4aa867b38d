"""Deal rows into shards of equal row counts in uniformly random order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlab.llm.storage import stored

ROWS_PER_BLOCK = 50_000


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (gapless from 0).

    A uniform shuffle with exact sizes: shard sizes differ by one row at most. How
    many rows each partition sends to each shard is drawn from the multivariate
    hypergeometric distribution, as a uniform permutation of all rows would send
    them. Each partition then permutes its rows over those places, rows are
    exchanged, and each shard is permuted again.

    A shard is ordered in blocks of about 50,000 rows, so no task holds a whole
    shard. Values do not matter: nulls and repeated rows are dealt like any other,
    and an empty table gives an empty one. Columns named ``shard`` or ``slot`` are
    replaced. Rows are stored once on the way, compressed, each with its partition and
    place there, which decide where it goes however the stored table is split for reading.
    """
    names = [name for name in rows.columns if name not in ("shard", "slot")]
    at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    kept = stored(rows.select(*names, F.spark_partition_id().alias("_part"), at.alias("_at")))
    sizes = {row["_part"]: row["count"] for row in kept.groupBy("_part").count().collect()}
    total, draw = sum(sizes.values()), np.random.default_rng(seed)
    room = np.array([total // shards + (at < total % shards) for at in range(shards)], dtype=np.int64)
    counts: dict[int, np.ndarray] = {}
    for part in sorted(sizes):
        counts[part] = draw.multivariate_hypergeometric(room, sizes[part], method="marginals")
        room = room - counts[part]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=2)
        def places(part: int) -> tuple[np.ndarray, np.ndarray]:
            own = np.random.default_rng([seed, 1, part])
            return own.permutation(np.repeat(np.arange(shards, dtype=np.int32), counts[part])), own.random(sizes[part])

        for batch in batches:
            parts, ats = (batch.column(name).to_numpy() for name in ("_part", "_at"))
            shard, order = np.empty(len(parts), dtype=np.int32), np.empty(len(parts))
            for part in np.unique(parts):
                own = parts == part
                shard[own], order[own] = (drawn[ats[own]] for drawn in places(int(part)))
            rest = batch.drop_columns(["_part", "_at"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(shard), pa.array(order)], names=[*rest.schema.names, "shard", "_order"])

    def send(chosen: DataFrame) -> DataFrame:
        fields = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in chosen.drop("_part", "_at").schema)
        return chosen.mapInArrow(dealt, f"{fields}shard int, _order double").withColumn("_block", F.floor(F.col("_order") * blocks))

    blocks = max(1, -(-total // (shards * ROWS_PER_BLOCK)))
    sent, marks = send(kept), send(kept.select("_part", "_at"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = marks.groupBy("shard", "_block").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_order"))
    placed = sent.withColumn("_within", within).join(starts, ["shard", "_block"])
    return placed.select(*names, "shard", (F.col("_start") + F.col("_within") - 1).cast("long").alias("slot"))


def sharded_documents_report(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, texts included, dealt into 40 shards of equal row counts; sizes and checksums are those of the dealt texts."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    dealt = shuffle_into_shards(docs, shards=40)
    text = F.coalesce(F.col("text"), F.lit(""))
    return dealt.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
