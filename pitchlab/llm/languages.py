"""Language identification, trained on the corpus' own labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES = 1 << 15
UNKNOWN = "und"
CHARS_AT_ONCE = 1 << 20


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed string of one to three characters occurs in a lower-cased text."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    whole = f" {(text or '').lower()} "
    for at in range(0, len(whole) - 2, CHARS_AT_ONCE):
        chars = np.frombuffer(whole[at : at + CHARS_AT_ONCE + 2].encode("utf-32-le", "replace"), dtype=np.uint32)
        one = chars[:-2] * np.uint32(0x9E3779B1)
        two = (one ^ chars[1:-1]) * np.uint32(0x85EBCA6B)
        three = (two ^ chars[2:]) * np.uint32(0xC2B2AE35)
        for grams in (one, two, three):
            counts += np.bincount(grams >> np.uint32(17), minlength=FEATURES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` by feature and language, for TF-IDF vectors of length one."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.flatnonzero(counts)
        values = np.log1p(counts[places]) * self.idf[places]
        return places, values / max(float(np.linalg.norm(values)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        places, values = self.vector(gram_counts(text))
        chances = softmax(values @ self.weights[places] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def different_texts(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` different texts of each ``lang``, those with the least hashes, once each."""
    hashed = rows.withColumn("hash", F.xxhash64("text", F.lit(1)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    least = hashed.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    # At most that many hashes for each language, hence small enough to broadcast.
    return hashed.join(F.broadcast(least), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")


def train_languages(
    labelled: DataFrame, rows_per_language: int = 500, text: str = "text", language: str = "lang", passes: int = 3
) -> LanguageModel:
    """Fit sparse multinomial logistic regression on character n-grams.

    Document frequencies come from all labelled rows. The weights are fitted on up to
    ``rows_per_language`` different texts of each language, those with the least hashes,
    so copies of a text count once. They are fitted by following the regularised leader with an elastic-net penalty; a fifth of
    them is held back to fit the temperature. Rows with a null text or label are
    ignored; without any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    known = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(known)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for body in batch["text"].to_pylist():
                total += gram_counts(body) > 0
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "docs"])

    docs = np.zeros(FEATURES)
    for row in rows.select("text").mapInArrow(frequencies, "place long, docs long").groupBy("place").sum("docs").collect():
        docs[row[0]] = row[1]
    idf = np.log((1 + sum(known.values())) / (1 + docs)) + 1

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [gram_counts(body).astype(np.uint32).tobytes() for body in batch["text"].to_pylist()]
            packed = [np.flatnonzero(np.frombuffer(c, np.uint32)).astype(np.uint32) for c in counts]
            values = [np.frombuffer(c, np.uint32)[p].tobytes() for c, p in zip(counts, packed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([p.tobytes() for p in packed]), pa.array(values, pa.binary())], names=["lang", "places", "counts"]
            )

    drawn = different_texts(rows, rows_per_language)
    sample = drawn.mapInArrow(sparse, "lang string, places binary, counts binary").collect()
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))), 1.0)
    vectors = []
    for row in sorted(sample, key=lambda row: (bytes(row["places"]), bytes(row["counts"]), row["lang"])):
        counts = np.zeros(FEATURES)
        counts[np.frombuffer(row["places"], np.uint32)] = np.frombuffer(row["counts"], np.uint32)
        vectors.append((*model.vector(counts), languages.index(row["lang"])))
    order = np.random.default_rng(5).permutation(len(vectors))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    weights = follow_the_leader([vectors[i] for i in used], len(languages), passes)
    return LanguageModel(languages, idf, weights, temperature([vectors[i] for i in held], weights))


def follow_the_leader(
    vectors: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int, rate: float = 1.0, l1: float = 0.02, l2: float = 0.02
) -> np.ndarray:
    """Weights that minimise the losses seen so far plus the elastic-net penalty, one vector at a time."""
    lead, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def leader(lead: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares)) / rate + l2)

    for _ in range(passes):
        for places, values, label in vectors:
            weights = leader(lead[places], squares[places])
            error = softmax(values @ weights)
            error[label] -= 1
            slope = np.outer(values, error)
            more = squares[places] + slope**2
            lead[places] += slope - (np.sqrt(more) - np.sqrt(squares[places])) / rate * weights
            squares[places] = more
    return leader(lead, squares)


def temperature(vectors: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> float:
    """The divisor of scores that makes the held-back labels likeliest."""
    if not vectors:
        return 1.0
    scores = np.array([values @ weights[places] for places, values, _ in vectors])
    labels = np.array([label for *_, label in vectors])
    tried = np.geomspace(0.05, 5, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; ``und`` and 0 for a text that is null or has no letter.

    Existing columns of these names are replaced.
    """
    rest = [name for name in docs.columns if name not in ("lang_pred", "score")]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(body) for body in batch[text].to_pylist()]
            columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in rest)
    return docs.select(*rest).mapInArrow(predicted, f"{fields}, lang_pred string, score double")


def document_languages_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
