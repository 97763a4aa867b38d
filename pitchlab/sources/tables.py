"""Curated tables on Parquet: append, partitioned layout, guarded scans,
raw backup, staging, CSV export and replacement of games.

Plain Parquet has no row-level delete. Curated tables are therefore changed a game
at a time: new rows are written beside the old ones, then a small list of versions
says which rows of a game count (see :func:`publish_games`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitchlab.operators.sizing import small_side
from pitchlab.schemas import struct_type

BUCKET_COLUMN = "game_bucket"
DEFAULT_BUCKETS = 64
VERSION_DDL = "game_id bigint, number bigint, version string"

# Replaced games that a reader leaves out by literal filters; beyond that it joins to the list of versions.
LITERAL_GAMES = 2_000

# Version folders that this process has written. Only these are ever removed.
_written: set[str] = set()

# Writers of per-game partitions spread each game over this many tasks, so a
# game with an outsized share of the rows is still written in parallel.
GAME_WRITE_SPREAD = 8


def game_bucket(game_id: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """A stable hash bucket of a game id, for partitioning small per-game tables."""
    return F.pmod(F.xxhash64(game_id), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_table_path(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read a Parquet table; with a DDL, select its columns in declared order."""
    if ddl is None:
        return spark.read.parquet(path)
    schema = struct_type(ddl)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def of_games(df: DataFrame, games: DataFrame) -> DataFrame:
    """The rows of ``df`` whose game occurs in ``games``.

    The ids become literals, so folders and row groups of other games are not read.
    """
    return df.where(F.col("game_id").isin([row[0] for row in games.select("game_id").distinct().collect()]))


def publish_games(rows: DataFrame, path: str, games: DataFrame | None = None, by_game: bool = False) -> None:
    """Replace all rows of ``games`` in a table that :func:`read_published` reads.

    The new rows go to a folder of their own. Only then are they entered in the
    table's list of versions, in one file, so readers see all of the change or
    nothing, and a stop at any point leaves the earlier rows in place. A game of
    ``games`` without new rows becomes empty; without ``games`` every game is
    replaced. ``by_game`` lays the rows out in one folder per game. Earlier versions
    stay on disk until :func:`compact_published` runs. One job at a time may write to a table.
    """
    spark, version = rows.sparkSession, f"v{uuid.uuid4().hex}"
    folder = f"{path}/rows/version={version}"
    writer = rows.write.partitionBy("game_id") if by_game else rows.write
    writer.parquet(folder)
    _written.add(folder)
    replaced = spark.read.schema("game_id bigint").parquet(folder)
    last = 0
    if table_exists(spark, f"{path}/versions"):
        known = spark.read.schema(VERSION_DDL).parquet(f"{path}/versions")
        last = known.agg(F.max("number")).first()[0] or 0
        games = known if games is None else games
    if games is not None:
        replaced = replaced.union(games.select("game_id"))
    entries = replaced.distinct().select("game_id", F.lit(last + 1).cast("bigint").alias("number"), F.lit(version).alias("version"))
    entries.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _current_versions(spark: SparkSession, path: str) -> tuple[DataFrame, list[str], list[Row]]:
    """Each game's current version, the versions that hold current rows, and the games replaced within those."""
    known = spark.read.schema(VERSION_DDL).parquet(f"{path}/versions")
    current = known.groupBy("game_id").agg(F.max_by("version", "number").alias("version"))
    live = sorted(row["version"] for row in current.select("version").distinct().collect())
    older = known.where(F.col("version").isin(live)).join(current, ["game_id", "version"], "left_anti")
    return current, live, older.select("version", "game_id").distinct().limit(LITERAL_GAMES + 1).collect()


def read_published(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Each game's latest rows in a table written by :func:`publish_games`.

    Only folders of versions that hold current rows are opened, and games replaced since
    are left out by filters on the folder names, so replaced rows are not read.
    """
    current, live, older = _current_versions(spark, path)
    reader = spark.read if ddl is None else spark.read.schema(struct_type(f"{ddl}, version string"))
    if live:
        rows = reader.option("basePath", f"{path}/rows").parquet(*[f"{path}/rows/version={version}" for version in live])
    else:
        rows = reader.parquet(f"{path}/rows").limit(0)
    if len(older) > LITERAL_GAMES:
        rows = rows.join(current, ["game_id", "version"], "left_semi")
    else:
        for version in sorted({row["version"] for row in older}):
            games = [row["game_id"] for row in older if row["version"] == version]
            rows = rows.where((F.col("version") != version) | ~F.col("game_id").isin(games))
    rows = rows.drop("version")
    return rows if ddl is None else rows.select(*struct_type(ddl).fieldNames())


def compact_published(spark: SparkSession, path: str, ddl: str, order: list[str], by_game: bool = False) -> list[str]:
    """Store a published table's current rows once, in few files, and remove the versions they replace.

    The rows are published as one new version, so readers see the same table before,
    during and after, and a stop at any point leaves it complete. A table that is
    compact already stays as it is. Readers that opened the table before must have
    finished. Only folders written by this process are removed; the others that no
    reader needs any more are returned, for whoever owns them to clear.
    """
    _, live, older = _current_versions(spark, path)
    if len(live) > 1 or older:
        rows = read_published(spark, path, ddl)
        # A game is bounded by the length of a match, so one task can write it into one file.
        publish_games(rows.repartition("game_id").sortWithinPartitions("game_id", *order), path, by_game=by_game)
        _, live, _ = _current_versions(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(hadoop(f"{path}/rows"))]
    unused = [f"{path}/rows/{name}" for name in names if name.startswith("version=") and name.removeprefix("version=") not in live]
    for folder in _written.intersection(unused):
        files.delete(hadoop(folder), True)
        _written.discard(folder)
        unused.remove(folder)
    return unused


def conform_batch(df: DataFrame, ddl: str) -> DataFrame:
    """Bind a batch to a declared schema by column name.

    A batch missing a declared column, or holding one of another type, is
    refused with ``ValueError`` before anything is written.
    """
    schema = struct_type(ddl)
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    wrong = [f.name for f in schema.fields if f.name in have and have[f.name] != f.dataType]
    if missing or wrong:
        raise ValueError(f"batch refused: missing columns {missing}, other types {wrong}")
    return df.select(*[f.name for f in schema.fields])


def append_table(df: DataFrame, path: str, ddl: str, mode: str = "append") -> None:
    """Write a batch to a table in declared column order.

    ``append`` keeps earlier rows (nothing is deduplicated or updated);
    ``overwrite`` leaves exactly this batch.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    conform_batch(df, ddl).write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str]) -> None:
    """Lay a table out in partition folders, rows sorted within each.

    Rows are range-partitioned on the partition and clustering columns, so
    every file holds one contiguous key range (tight Parquet row-group
    statistics for later range filters) and a large partition value is split
    across tasks by the sampled range bounds instead of landing in one task.
    Only partitions present in ``df`` are replaced.
    """
    (
        df.repartitionByRange(*partition_by, *cluster_by)
        .sortWithinPartitions(*partition_by, *cluster_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, ddl: str, games: Iterable[int] | None = None,
               dates: Iterable | None = None) -> DataFrame:
    """Scan the curated tracking table for chosen games and load days.

    At least one non-empty filter is required, so a caller cannot scan the
    whole table by mistake. The game filter prunes ``game_id`` partitions; the
    load day is the UTC date of ``created_at``.
    """
    games = list(games) if games is not None else []
    dates = list(dates) if dates is not None else []
    if not games and not dates:
        raise ValueError("read_table needs a non-empty games or dates filter")
    df = read_published(spark, path, ddl)
    if games:
        df = df.where(F.col("game_id").isin(games))
    if dates:
        # Ranges of the stored column, which Parquet statistics can prune.
        at, kind = F.col("created_at"), df.schema["created_at"].dataType
        days = [F.lit(d).cast("date") for d in dates]
        df = df.where(reduce(or_, [(at >= d.cast(kind)) & (at < F.date_add(d, 1).cast(kind)) for d in days]))
    return df


def append_new_deliveries(lines: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append landed lines whose delivery ``(source_file, file_modified)`` is not
    stored yet, so reruns and overlapping batches store each delivery once.

    The stored side of the anti-join is one row per delivery. In a table laid out
    by game, only the games of ``lines`` are looked at. Its lines are written by the
    tasks that read them, without a shuffle: a delivery holds one game, so each task
    has few games.
    """
    spark, new = lines.sparkSession, lines
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        stored = of_games(stored, lines) if partition_by == ["game_id"] else stored
        delivery = ["source_file", "file_modified"]
        new = lines.join(small_side(stored.select(*delivery).distinct()), delivery, "left_anti")
    if partition_by != ["game_id"]:
        new = new.repartition(*partition_by, "source_file")
    new.write.mode("append").partitionBy(*partition_by).parquet(path)


def backup_raw(accepted_tracking: DataFrame, accepted_metadata: DataFrame, raw_dir: str) -> None:
    """Append accepted lines, unflattened and with their game id, to the raw
    zone: ``<raw_dir>/tracking`` by game, ``<raw_dir>/metadata`` by game
    bucket. Each delivery is stored once across runs."""
    tracking = accepted_tracking.drop("clock_us")
    append_new_deliveries(tracking, f"{raw_dir}/tracking", ["game_id"])
    metadata = accepted_metadata.withColumn(BUCKET_COLUMN, game_bucket(F.col("game_id")))
    append_new_deliveries(metadata, f"{raw_dir}/metadata", [BUCKET_COLUMN])


def export_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8, comma-separated CSV with a header, replacing earlier files.

    Fields holding a comma, quote or line break are quoted with quotes doubled;
    NULL is an empty unquoted field and text keeps its surrounding blanks.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read an export written by :func:`export_csv` back with its schema."""
    return (
        spark.read.schema(struct_type(ddl))
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def truncate_staging(spark: SparkSession, database: str, location: str,
                     frames: DataFrame, sheets: DataFrame) -> DataFrame:
    """Stage both kinds of landed lines as managed tables, then empty them.

    The tables keep their schemas and accept new rows. Returns one row per
    staging table with its row count and declared column count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    out = []
    for name, df in (("tracking", frames), ("metadata", sheets)):
        table = f"{database}.{name}"
        df.write.mode("overwrite").saveAsTable(table)
        spark.sql(f"TRUNCATE TABLE {table}")
        t = spark.table(table)
        out.append((name, t.count(), len(t.columns)))
    return spark.createDataFrame(out, "table_name string, row_count bigint, column_count bigint")
