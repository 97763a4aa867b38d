"""Remove long passages of words that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.batches import as_bytes, slabs
from pitchlab.llm.repeats import covered, with_repeats
from pitchlab.llm.rolling import Layout


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words that lie in a repeated window of ``window`` words.

    Level-wise doubling: windows of a quarter of the length are looked at first, and
    only those that occur again are extended to half and then to the full length,
    at the places where their text goes on differently. All occurrences of a passage are removed, the
    first one too, and windows are judged on the input.

    Words are runs of characters other than ASCII white space. Returns the id,
    ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by one space).
    A null, empty or blank text has no words and an empty ``kept``; rows with a
    null or repeated id are kept as they are; other columns are not returned.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found = with_repeats(rows, "text", "word", window, seed=window // 4 + 1, blocks=(window // 2 + 1, 1))
    kind = docs.schema[id_column].dataType.simpleString()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch):
                layout = Layout(as_bytes(slab["text"]), "word")
                counts, removed, texts = [], [], []
                for at, runs in enumerate(slab["_repeats"].to_pylist()):
                    start, stop = layout.bounds[at], layout.bounds[at + 1]
                    gone = covered(runs, stop - start, window)
                    words = zip(layout.starts[start:stop][~gone], layout.ends[start:stop][~gone], strict=True)
                    counts.append(len(gone))
                    removed.append(int(gone.sum()))
                    texts.append(b" ".join([layout.data[a:b].tobytes() for a, b in words]).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [slab["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                    names=["id", "n_words", "n_removed", "kept"],
                )

    result = found.mapInArrow(kept, f"id {kind}, n_words long, n_removed long, kept string")
    return result.withColumnRenamed("id", id_column)


def repeated_passages_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat elsewhere, with a digest of what is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
