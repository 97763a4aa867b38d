"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order; each takes ``(spark, docs, tables)`` and
returns what the next one works on. ``run`` applies them to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.contamination import drop_contaminated
from pitchlab.llm.packing import default_ranks, pack_documents
from pitchlab.llm.pseudonyms import configured_key, pseudonymised
from pitchlab.llm.quality import keep_good
from pitchlab.llm.simhash import drop_near_duplicates
from pitchlab.plans.workspace import work_dir


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonymised(docs, configured_key(spark)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
