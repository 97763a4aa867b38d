"""Line up the tokens that two tokenizers give for the same texts."""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitchlab.llm.batches import slabs
from pitchlab.llm.packing import default_ranks
from pitchlab.llm.storage import stored
from pitchlab.llm.tokens import SPLIT
from pitchlab.operators.sizing import small_side

SPACE = "▁"


def nearest_common(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each part of the tokens, the end nearest its middle that both sides have, or -1."""
    sizes = last - first
    starts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(first - starts, sizes)
    common = ends_b[np.searchsorted(ends_b, ends_a[at])] == ends_a[at]
    middle = np.repeat(first + last, sizes)
    far = np.where(common, np.abs(2 * at - middle) * len(ends_a) + at, np.iinfo(np.int64).max)
    best = np.minimum.reduceat(far, starts)
    return np.where(best < np.iinfo(np.int64).max, best % len(ends_a), -1)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Cut two tokenisations of the same texts wherever both have a token end.

    Takes each token's end in bytes, over all texts, and the first and last token of each
    text on one side. Divide and conquer, all parts at once: each is cut at a common end
    near its middle, found by bisection among the other side's ends, and both halves are
    cut further. A part without a common end is a group. Returns each group's last token.
    """
    done = []
    while len(first):
        cut, middle = np.full(len(first), -1), (first + last) // 2
        hit = (middle < last) & (ends_b[np.searchsorted(ends_b, ends_a[middle])] == ends_a[middle])
        cut[hit] = middle[hit]
        other = np.flatnonzero(~hit & (first < last))
        if len(other):
            cut[other] = nearest_common(ends_a, ends_b, first[other], last[other])
        whole = cut < 0
        done.append(last[whole])
        cut, first, last = cut[~whole], first[~whole], last[~whole]
        # Both halves side by side: ends are then looked up in ascending order.
        first, last = np.column_stack([first, cut + 1]).ravel(), np.column_stack([cut, last]).ravel()
    return np.sort(np.concatenate([*done, np.empty(0, np.int64)]))


class TokenPair:
    """Two tokenizers whose tokens are lined up."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.one = tiktoken.Encoding("one", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.other = SentencePieceProcessor(model_proto=model)
        pieces = [self.other.IdToPiece(at) for at in range(self.other.GetPieceSize())]
        self.spelled_a = dict(zip(merges.values(), merges, strict=True))
        self.spelled_b = [
            bytes([int(piece[3:-1], 16)]) if self.other.IsByte(at) else piece.replace(SPACE, " ").encode() for at, piece in enumerate(pieces)
        ]
        self.size_a = max(self.spelled_a) + 1
        self.lengths_a = np.array([len(self.spelled_a.get(token, b"")) for token in range(self.size_a)])
        self.lengths_b = np.array(list(map(len, self.spelled_b)))
        # Each id as text with the sign that follows it: inside a side, or at its end.
        self.written = [f"{token}{sign}" for size, end in ((self.size_a, "|"), (len(pieces), ";")) for token in range(size) for sign in ("," + end)]

    def ids(self, text: str | None, other: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """A text's ids on both sides, none where they don't spell a blank and the text. ``other`` are those of the second."""
        body = f" {text or ''}"
        one = self.one.encode_to_numpy(body, disallowed_special=())
        if text and b"".join(map(self.spelled_a.__getitem__, one.tolist())) == body.encode() == b"".join(map(self.spelled_b.__getitem__, other)):
            return one, np.array(other, np.uint32)
        return one[:0], one[:0]

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str], pa.Array]:
        """Per text the numbers of tokens on both sides, of groups and of links, the groups as text, and the links."""
        sides = list(map(self.ids, texts, self.other.encode([text or "" for text in texts], num_threads=1)))
        counts = [np.array([len(side[at]) for side in sides]) for at in (0, 1)]
        a, b = (np.concatenate([side[at] for side in sides]).astype(np.int64) for at in (0, 1))
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        filled, stops = np.flatnonzero(counts[0]), np.cumsum(counts[0])
        last = stops[filled] - 1
        group = group_ends(ends_a, ends_b, last + 1 - counts[0][filled], last)
        # A group's tokens are written one side after the other.
        group_a, group_b = np.searchsorted(group, np.arange(len(a))), np.searchsorted(ends_a[group], ends_b)
        size_a, size_b = np.bincount(group_a, minlength=len(group)), np.bincount(group_b, minlength=len(group))
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = a * 2 + np.isin(np.arange(len(a)), group, assume_unique=True)
        closing = np.zeros(len(b), bool)
        closing[np.cumsum(size_b) - 1] = True
        signs[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = (self.size_a + b) * 2 + closing
        bounds = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
        groups = ["".join(map(self.written.__getitem__, signs[at:to].tolist()))[:-1] for at, to in zip(bounds, bounds[1:], strict=False)]
        # Between two neighbouring ends of either side lies one token of each: a link.
        cut_a, cut_b = np.zeros((2, ends_a[-1] + 1 if len(a) else 1), bool)
        cut_a[ends_a] = cut_b[ends_b] = True
        every = np.flatnonzero(cut_a | cut_b)
        at_a, at_b = np.cumsum(cut_a)[every] - cut_a[every], np.cumsum(cut_b)[every] - cut_b[every]
        owner = np.searchsorted(stops, at_a, side="right")
        width = len(self.spelled_b)
        links, often = np.unique((owner * self.size_a + a[at_a]) * width + b[at_b], return_counts=True)
        pairs = pa.StructArray.from_arrays([
            pa.array((links // width % self.size_a).astype(np.int32)), pa.array((links % width).astype(np.int32)), pa.array(often.astype(np.int64)),
        ], ["a", "b", "n"])
        offsets = np.searchsorted(links, np.arange(len(texts) + 1) * (self.size_a * width))
        numbers = [*counts, np.bincount(np.searchsorted(stops, group, side="right"), minlength=len(texts)), np.bincount(owner, minlength=len(texts))]
        return numbers, groups, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pairs)


@lru_cache(maxsize=2)
def token_pair(ranks: bytes, model: bytes) -> TokenPair:
    """Both tokenizers, kept by each worker."""
    return TokenPair(ranks, model)


def aligned(docs: DataFrame, ranks: bytes, model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens that two tokenizers give for each text, in groups that cover the same bytes.

    ``ranks`` is the content of a byte-pair rank file, ``model`` that of a piece model.
    Both encode the text after one blank; special tokens in it are ordinary text.
    Returns per row the id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids of the first and the second tokenizer) and ``links``: each
    pair ``a``, ``b`` of ids whose tokens share a byte, and how many times ``n`` it does here.

    Null and empty texts have no tokens, nor have texts that the tokens don't spell
    exactly. Repeated rows and null ids are kept; an empty table gives none.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def lined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_pair(ranks, model)
        for batch in batches:
            for slab in slabs(batch):
                numbers, groups, links = known.align(slab["text"].to_pylist())
                columns = [slab["id"], *[pa.array(column.astype(np.int64)) for column in numbers], pa.array(groups, pa.string()), links]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        lined_up, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:long>>"
    ).withColumnRenamed("id", id_column)


def link_counts(rows: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair ``a``, ``b``, and whether no other pair of ``b`` has more."""
    counts = stored(rows.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return stored(counts.join(small_side(most), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")))


def with_link_counts(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` of :func:`aligned` with ``count_sum``, the corpus-wide counts of their links added up,
    and ``n_best``, the links whose pair is the commonest of its second id.

    The counts are joined by broadcast while they are small; beyond that the links are
    shuffled, one row per document and pair, so common pairs can be split like any skewed key.
    """
    numbered = stored(rows.withColumn("_row", F.monotonically_increasing_id()))
    links = numbered.select("_row", F.inline("links")).join(small_side(link_counts(numbered)), ["a", "b"])
    sums = links.groupBy("_row").agg(
        F.sum(F.col("n") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best")
    )
    return numbered.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["count_sum", "n_best"])


def default_model() -> bytes:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def aligned_documents_report(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups."""
    rows = aligned(spark.read.parquet(f"{tables}/documents.parquet"), default_ranks(), default_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(rows.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
