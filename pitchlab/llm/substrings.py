"""Remove long strings of bytes that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.batches import as_bytes, slabs
from pitchlab.llm.repeats import covered, with_repeats


def remove_repeated_substrings(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes that lie in a repeated string of ``length`` bytes.

    Gives what a suffix array of the corpus gives when neighbouring suffixes that
    share ``length`` bytes are marked, but only sorts the places where repeated
    strings begin and end (see ``repeats``). Strings never reach across documents,
    all occurrences are removed, the first one too, and strings are judged on the
    input.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept`` (the other bytes; binary, since a cut may fall inside a character). A
    null text counts as empty; rows with a null or repeated id are kept as they
    are; other columns are not returned.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found = with_repeats(rows, "text", "byte", length, seed=length // 4, blocks=(16, 1))
    kind = docs.schema[id_column].dataType.simpleString()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch):
                sizes, removed, spans, texts = [], [], [], []
                for data, runs in zip(as_bytes(slab["text"]), slab["_repeats"].to_pylist(), strict=True):
                    gone = covered(runs, len(data), length)
                    sizes.append(len(data))
                    removed.append(int(gone.sum()))
                    spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                    texts.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes() if runs else data)
                counts = [pa.array(values, pa.int64()) for values in (sizes, removed, spans)]
                yield pa.RecordBatch.from_arrays(
                    [slab["id"], *counts, pa.array(texts, pa.binary())],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    result = found.mapInArrow(kept, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_column)


def repeated_substrings_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of each document repeat elsewhere, with a digest of what is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = remove_repeated_substrings(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
