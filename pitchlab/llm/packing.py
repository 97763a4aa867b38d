"""Pack documents into training sequences, neighbours in content side by side."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.batches import as_bytes, slabs
from pitchlab.llm.tokens import tokenizer

FEATURES, AXES, DEPTH = 4096, 3, 16
PROJECTION = np.random.default_rng(11).standard_normal((FEATURES, AXES))
END_OF_DOCUMENT = 1


def hilbert_keys(points: np.ndarray, depth: int) -> np.ndarray:
    """The place of each point (rows of integers below ``2**depth``) along a Hilbert curve.

    Goes down the curve's levels: at each, the point's cell gives one digit of the
    key, and the axes are swapped and mirrored as that cell's piece of the curve is.
    """
    axes = points.astype(np.int64).T.copy()
    count = len(axes)
    for level in range(depth - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(count):
            flip = (axes[axis] >> level & 1).astype(bool)
            axes[0] ^= np.where(flip, low, 0)
            swap = np.where(flip, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= swap
            axes[axis] ^= swap
    for axis in range(1, count):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for level in range(depth - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for level in range(depth - 1, -1, -1):
        for axis in range(count):
            key = key << 1 | axes[axis] >> level & 1
    return key


def curve_places(texts: list[bytes]) -> np.ndarray:
    """Where each text's hashed vector of four-byte strings lies on the curve."""
    points = np.zeros((len(texts), AXES))
    for row, text in enumerate(texts):
        data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
        if len(data) > 3:
            grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
            counts = np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES)
            points[row] = (counts - len(grams) / FEATURES) @ PROJECTION / np.linalg.norm(counts)
    cells = (1 << DEPTH) / (1 + np.exp(-1.7 * points))
    return hilbert_keys(np.minimum(cells.astype(np.int64), (1 << DEPTH) - 1), DEPTH)


def pack_documents(
    docs: DataFrame, ranks: bytes, length: int = 2048, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of documents placed in sequences of ``length`` tokens.

    Documents are sorted by the place of their hashed vector on a space-filling
    curve and laid end to end in that order, so neighbours in a sequence are alike.
    The stream is cut every ``length`` tokens; what remains at a partition's end is
    cut at powers of two, so no sequence needs padding.

    ``ranks`` is the content of a byte-pair rank file. Every document ends with the
    id 1; a null or empty text is that id alone. Rows with null or repeated ids are
    packed like others. Returns the id, ``start`` (the document's tokens before the
    piece), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("place", pa.array(curve_places(as_bytes(batch["text"]))))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequence = tokenizer(ranks), TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []
        held = 0

        def cut(sizes: list[int]) -> pa.RecordBatch:
            """Fill sequences of these sizes from the documents that wait."""
            nonlocal sequence, held
            rows, at, done = [], 0, 0
            for size in sizes:
                room = size
                while room:
                    key, ids, total = waiting[at]
                    taken, waiting[at] = ids[done : done + room], waiting[at]
                    rows.append((key, total - len(ids) + done, len(taken), taken.tobytes(), total, sequence, size - room))
                    room, done = room - len(taken), done + len(taken)
                    if done == len(ids):
                        at, done = at + 1, 0
                sequence += 1
            del waiting[:at]
            if done:
                key, ids, total = waiting[0]
                waiting[0] = (key, ids[done:], total)
            held -= sum(sizes)
            columns = [list(column) for column in zip(*rows, strict=True)] or [[]] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.types, strict=True)], schema=fields)

        for batch in batches:
            fields = pa.schema([
                ("id", batch.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
            ])
            for slab in slabs(batch):
                for key, body in zip(slab["id"].to_pylist(), slab["text"].to_pylist(), strict=True):
                    ids = np.append(words.ids(body or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    waiting.append((key, ids, len(ids)))
                    held += len(ids)
                yield cut([length] * (held // length))
        if held:
            yield cut([1 << bit for bit in range(held.bit_length() - 1, -1, -1) if held >> bit & 1])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    along = rows.mapInArrow(placed, f"id {kind}, text string, place long").repartitionByRange("place", "id")
    result = along.sortWithinPartitions("place", "id").select("id", "text").mapInArrow(
        packed, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return result.withColumnRenamed("id", id_column)


def default_ranks() -> bytes:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def packed_documents_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048, with a digest of each piece."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), default_ranks())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
