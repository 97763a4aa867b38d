"""SimHash near-duplicate detection: fingerprints that differ in a few bits are linked."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.batches import as_bytes
from pitchlab.operators.components import connected_components
from pitchlab.plans.workspace import checkpoint

SHINGLE_HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
BITS = 64
TILE = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: each bit is set if it is set in over half of the shingles' hashes.

    Letters A-Z count as lower case and words end at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - shingle + 1)
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    starts = starts[:count].tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = zip(starts[at : at + SHINGLES_AT_ONCE], stops[at : at + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], SHINGLE_HASH_SEED) for a, b in part], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs``' ids with their ``fingerprint`` (as a long) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links, a document's own
    included. Pigeonhole: fingerprints are cut into blocks, and a close pair agrees
    on all but ``distance`` of them, so only fingerprints that agree on some choice
    of blocks are compared. Copies share a fingerprint and are compared once.

    Null, empty and blank texts have fingerprint 0 and are linked with one another.
    Rows with a null id have the component of their fingerprint's other rows, or
    null; repeated rows are returned as often as they come.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(data, shingle) for data in as_bytes(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    prints = checkpoint(rows.mapInArrow(mapped, f"id {kind}, fingerprint long"))
    kinds = checkpoint(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = connected_components(close_pairs(kinds.select("fingerprint"), distance))
    member = kinds.join(groups, kinds.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint", "left").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def block_choices(distance: int, fingerprints: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under one of them at least.

    With more blocks a mask has more bits and fewer chance matches, but there are
    more masks. Takes the fewest blocks whose masks tell ``fingerprints`` random
    values apart, so the work per fingerprint stays level as the corpus grows.
    """
    for blocks in range(distance + 1, 13):
        edges = [BITS * at // blocks for at in range(blocks + 1)]
        if (blocks - distance) * (BITS // blocks) >= min(36, fingerprints.bit_length()):
            break
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct fingerprints. Within a group that agrees on some
    blocks, the links span each component and are not all pairs: their number stays
    below the number of fingerprints. Groups over ``TILE`` fingerprints are dealt out as pairs
    of tiles, each compared by itself.
    """
    masks = block_choices(distance, prints.count())
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(at).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("part")) for at, mask in enumerate(signed)]))
    keyed = prints.select("fingerprint", keys.alias("key")).select("fingerprint", "key.choice", "key.part")
    sizes = keyed.groupBy("choice", "part").agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = (
        keyed.join(sizes, ["choice", "part"])
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .select("choice", "part", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "fingerprint")
    )
    keys = ["choice", "part", "x", "y"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(distance), "a long, b long").distinct()


def _links(distance: int):
    def spanning(prints: np.ndarray) -> list[tuple[int, int]]:
        """Search outwards from each fingerprint among those not reached yet."""
        links, left = [], prints
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                one = reached.pop()
                near = np.bitwise_count((left ^ one).view(np.uint64)) <= distance
                if near.any():
                    found = left[near]
                    links += [(one, other) for other in found]
                    reached += list(found)
                    left = left[~near]
        return links

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros((0, 4), dtype=np.int64), np.zeros(0, dtype=np.int64)

        def linked(ends: np.ndarray) -> pa.RecordBatch:
            links, start = [], 0
            for end in ends:
                if end - start > 1:
                    links += spanning(prints[start:end])
                start = end
            pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            new = np.stack([batch[name].to_numpy().astype(np.int64) for name in ("choice", "part", "x", "y")], axis=1)
            keys, prints = np.concatenate((keys, new)), np.concatenate((prints, batch["fingerprint"].to_numpy()))
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(ends):
                yield linked(ends)
                keys, prints = keys[ends[-1] :], prints[ends[-1] :]
        if len(prints):
            yield linked(np.array([len(prints)]))

    return mapped


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, so ids may be null or repeated.
    """
    name = F.col(id_column)
    row = F.struct(name.isNull().alias("unnamed"), name.alias("id"), F.monotonically_increasing_id().alias("number"))
    rows = checkpoint(docs.withColumn("_row", row))
    groups = near_duplicate_groups(rows, shingle, distance, "_row")
    keep = groups.where(F.col("_row") == F.col("component_id")).select(F.col("_row.number").alias("_kept"))
    return rows.join(keep, F.col("_row.number") == F.col("_kept"), "left_semi").select(docs.columns)


def near_duplicates_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
