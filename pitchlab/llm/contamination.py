"""Find benchmark items that appear in documents, also with their parts in another order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.batches import as_bytes, slabs
from pitchlab.llm.repeats import text_key
from pitchlab.llm.rolling import SEED_BASE, Layout, Stretches
from pitchlab.plans.workspace import checkpoint

#: The sieve of benchmark seeds has two bits a seed and takes 32 MB at most.
MOST_FILTER_BITS, SECOND_PROBE = 1 << 28, 32
#: Lower case for A-Z; a space for every other ASCII character that is no letter or digit.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(texts: list[bytes]) -> Layout:
    """Words without case or punctuation."""
    return Layout([text.translate(PLAIN) for text in texts], "word")


def tiled_words(item: np.ndarray, body: np.ndarray, least: int) -> int:
    """How many words of ``item`` greedy string tiling finds in ``body`` (both as word codes).

    Takes the longest common stretches first, each word in one stretch at most, down
    to ``least`` words. Rolling hashes find the stretches of each length.
    """
    ours, theirs = Stretches(item, SEED_BASE), Stretches(body, SEED_BASE)
    hits = np.flatnonzero(np.isin(theirs.of_length(least), ours.of_length(least)))
    if not len(hits):
        return 0
    runs = np.diff(np.concatenate(([-1], np.flatnonzero(np.diff(hits) != 1), [len(hits) - 1])))
    used, taken = np.zeros(len(item), dtype=bool), np.zeros(len(body), dtype=bool)
    for length in range(min(len(item), int(runs.max()) + least - 1), least - 1, -1):
        free = hits[hits + length <= len(body)]
        marks = np.concatenate(([0], np.cumsum(taken)))
        free = free[marks[free + length] == marks[free]]
        codes = theirs.hashes(free, free + length)
        order = np.argsort(codes, kind="stable")
        codes, free = codes[order], free[order]
        for start, code in enumerate(ours.of_length(length)):
            if used[start : start + length].any():
                continue
            for at in free[np.searchsorted(codes, code) : np.searchsorted(codes, code, "right")]:
                if not taken[at : at + length].any():
                    used[start : start + length] = taken[at : at + length] = True
                    break
    return int(used.sum())


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, least: int = 5, share: float = 0.5, text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """Texts (``key``, see ``text_key``) that hold at least ``share`` of a benchmark item's words.

    Documents and items that share ``least`` words in a row are joined on them and
    compared by greedy string tiling, so an item is also found if its parts come in
    another order or with changes between them. Returns ``key, item_id, coverage``.

    Case and punctuation do not matter. Null and empty texts match nothing, nor do
    items of fewer than ``least`` words. Repeated items are reported once per id.
    """
    kind = benchmark.schema[item_id].dataType.simpleString()
    items = benchmark.select(F.col(item_id).alias("item"), F.col("text").alias("passage")).dropna(subset=["passage"]).distinct()
    seeds = checkpoint(items.withColumnRenamed("passage", "text").mapInArrow(_item_seeds(least), f"item {kind}, seed long").distinct())
    bits = min(MOST_FILTER_BITS, 1 << (1024 * seeds.count() + (1 << 20)).bit_length())
    probes = F.explode(F.array(F.col("seed"), F.shiftright("seed", SECOND_PROBE))).alias("spot")
    spots = seeds.select(probes).select(F.col("spot").bitwiseAND(F.lit(bits - 1)).alias("spot"))
    words = spots.groupBy(F.shiftright("spot", 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(spot & 7 as int))")).alias("bits"))
    sieve = np.zeros(bits // 8, dtype=np.uint8)
    for row in words.toLocalIterator():
        sieve[row["at"]] = row["bits"]

    keyed = docs.select(text_key(text).alias("key"), F.col(text).alias("text"))
    near = checkpoint(keyed.mapInArrow(_sharing(least, sieve), "key binary, text string, seeds array<long>").dropDuplicates(["key"]))
    pairs = near.select("key", F.explode("seeds").alias("seed")).join(seeds, "seed").select("key", "item").distinct()
    compared = pairs.join(near.select("key", "text"), "key").join(items, pairs["item"].eqNullSafe(items["item"])).select("key", pairs["item"], "text", "passage")
    found = compared.mapInArrow(_coverage(least), f"key binary, item {kind}, coverage double")
    best = found.where(F.col("coverage") >= share).groupBy("key", "item").agg(F.max("coverage").alias("coverage"))
    return best.withColumnRenamed("item", item_id)


def _windows(layout: Layout, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each window of ``least`` words that lies within one text."""
    codes = Stretches(layout.codes, SEED_BASE).of_length(least).view(np.int64)
    owner = np.repeat(np.arange(len(layout.bounds) - 1), np.diff(layout.bounds))[: len(codes)]
    inside = np.arange(len(codes)) + least <= layout.bounds[owner + 1]
    return codes[inside], owner[inside]


def _item_seeds(least: int):
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, owner = _windows(plain_words(as_bytes(batch["text"])), least)
            yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(owner)), pa.array(codes)], names=["item", "seed"])

    return mapped


def _sharing(least: int, sieve: np.ndarray):
    """Texts with a window that the sieve lets through; a join then sorts out chance matches."""
    mask = np.int64(len(sieve) * 8 - 1)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch):
                codes, owner = _windows(plain_words(as_bytes(slab["text"])), least)
                passed = np.ones(len(codes), dtype=bool)
                for spot in (codes & mask, codes >> SECOND_PROBE & mask):
                    passed &= (sieve[spot >> 3] >> (spot & 7).astype(np.uint8) & 1).astype(bool)
                codes, owner = codes[passed], owner[passed]
                rows, starts = np.unique(owner, return_index=True)
                seeds = [np.unique(part) for part in np.split(codes, starts[1:])] if len(rows) else []
                columns = [slab["key"].take(pa.array(rows)), slab["text"].take(pa.array(rows)), pa.array(seeds, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "text", "seeds"])

    return mapped


def _coverage(least: int):
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for body, passage in zip(as_bytes(batch["text"]), as_bytes(batch["passage"]), strict=True):
                item = plain_words([passage]).codes
                shares.append(tiled_words(item, plain_words([body]).codes, least) / len(item))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["item"], pa.array(shares, pa.float64())], names=["key", "item", "coverage"])

    return mapped


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    leaked = leaked_items(docs, benchmark, text=text).select(F.col("key").alias("_key")).distinct()
    return docs.withColumn("_key", text_key(text)).join(leaked, "_key", "left_anti").select(docs.columns)


def contaminated_documents_report(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's words found in them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    leaked = leaked_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.select("doc_id", text_key().alias("key")).join(leaked, "key").select("doc_id", "item_id", "coverage")
