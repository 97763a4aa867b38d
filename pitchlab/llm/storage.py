"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlab.plans.workspace import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder as a compressed table, and read from there.

    Cuts the lineage: later steps survive the loss of executors. Unlike
    ``checkpoint`` the table is compressed; it stays until the folder is cleared.
    """
    path = work_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
