"""Jobs that write tables and read them back, each taking ``(spark, tables_dir)``.

They exercise the storage side of the library over the whole input: every
job writes under a new folder in the session's checkpoint folder (see
:mod:`pitchlab.plans.workspace`) and returns what it wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.lineage import DEFAULT_RUN, Run
from pitchlab.operators import games, kinematics
from pitchlab.operators.games import GAME_PLAYERS_SUMMARY_SQL, GAME_SUMMARY_SQL
from pitchlab.operators.monitoring import column_fill
from pitchlab.operators.tracking import CURATED_TRACKING_SQL
from pitchlab.plans.ingest import (
    Warehouse,
    compact_curated,
    ingest_batch,
    ingest_games,
    read_curated,
    rebuild_from_backup,
    withdraw_deliveries,
)
from pitchlab.plans.model import GameData
from pitchlab.plans.workspace import work_dir
from pitchlab.schemas import (
    GAME_PLAYERS_SUMMARY_DDL,
    GAME_SUMMARY_DDL,
    GAME_TRACKING_DDL,
    LANDED_TRACKING_DDL,
    STEP_EXECUTION_DDL,
    column_names,
)
from pitchlab.sources import tables
from pitchlab.sources.landing import Landing, load_landing, read_metadata, read_tracking


def midpoint_cutoff(sheets: DataFrame) -> datetime:
    """The midpoint between the first and last document delivery: a default
    cutoff that splits the documents into an earlier and a later batch."""
    row = sheets.agg(F.min("file_modified").alias("lo"), F.max("file_modified").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) // 2


def _ntz(ts: datetime):
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def append_table_job(spark: SparkSession, tables_dir: str, cutoff: datetime | None = None,
                     run: Run = DEFAULT_RUN) -> DataFrame:
    """Append an earlier and a full game_summary batch to one table.

    Both batches stay: a game present in both appears twice. A batch whose
    columns do not match the declared schema is refused without writing.
    """
    landing = load_landing(spark, tables_dir)
    cutoff = cutoff or midpoint_cutoff(landing.sheets)
    docs = read_metadata(landing.sheets)
    early = games.game_summary(docs.where(F.col("file_modified") < _ntz(cutoff)), run)
    full = games.game_summary(docs, run)
    path = work_dir(spark, "append_table")
    tables.append_table(early, path, GAME_SUMMARY_DDL, mode="append")
    tables.append_table(full, path, GAME_SUMMARY_DDL, mode="append")
    return tables.read_table_path(spark, path, GAME_SUMMARY_DDL)


def backup_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up accepted lines of both kinds to the raw zone and return the raw
    tracking table read back."""
    landing = load_landing(spark, tables_dir)
    raw = work_dir(spark, "raw")
    tables.backup_raw(read_tracking(landing.frames), read_metadata(landing.sheets), raw)
    cols = ["game_id"] + column_names(LANDED_TRACKING_DDL)
    stored = spark.read.parquet(f"{raw}/tracking")
    return stored.withColumn("game_id", F.col("game_id").cast("bigint")).select(*cols)


def export_csv_job(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Export the players table as CSV and return the export read back."""
    g = GameData(load_landing(spark, tables_dir), run)
    path = work_dir(spark, "export_csv")
    tables.export_csv(g.players, path)
    return tables.read_csv_export(spark, path, GAME_PLAYERS_SUMMARY_DDL)


def ingest_games_job(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Ingest every landed line as one batch; return the curated tracking table."""
    landing = load_landing(spark, tables_dir)
    return ingest_games(spark, landing.frames, landing.sheets, work_dir(spark, "warehouse"), run)


def rebuild_from_backup_job(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Back up every accepted line, then build the curated tables from that
    backup; return the curated tracking table."""
    landing = load_landing(spark, tables_dir)
    root = work_dir(spark, "warehouse")
    tables.backup_raw(read_tracking(landing.frames), read_metadata(landing.sheets), Warehouse(root).raw)
    return rebuild_from_backup(spark, root, run)


def compact_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every calendar month of deliveries as a run of its own, then compact the
    curated tables; return the curated tracking table."""
    landing, root = load_landing(spark, tables_dir), work_dir(spark, "warehouse")
    month = F.date_trunc("month", F.col("file_modified")).cast("timestamp_ntz")
    landed = landing.frames.select(month.alias("month")).union(landing.sheets.select(month)).distinct()
    for (begun,) in sorted(landed.collect()):
        # A range of the stored column, so that Parquet statistics can leave out other months.
        ended = (begun + timedelta(days=31)).replace(day=1)
        within = (F.col("file_modified") >= _ntz(begun)) & (F.col("file_modified") < _ntz(ended))
        frames, sheets = (df.where(within) for df in (landing.frames, landing.sheets))
        ingest_batch(spark, frames, sheets, Warehouse(root), Run(f"{begun:%Y%m}".zfill(20), begun + timedelta(days=31)))
    compact_curated(spark, root)
    return read_curated(spark, root)["game_tracking"]


def load_report_job(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Ingest every landed line and report size and fill of the curated tables' columns."""
    landing, root = load_landing(spark, tables_dir), work_dir(spark, "warehouse")
    ingest_batch(spark, landing.frames, landing.sheets, Warehouse(root), run)
    return reduce(DataFrame.unionByName, [column_fill(table, name) for name, table in read_curated(spark, root).items()])


def replaced_deliveries(landing: Landing) -> DataFrame:
    """The earliest delivery of every file that was delivered more than once."""
    found = []
    for kind, lines in (("tracking", landing.frames), ("metadata", landing.sheets)):
        times = lines.groupBy("source_file").agg(F.min("file_modified").alias("file_modified"), F.max("file_modified").alias("last"))
        found.append(times.where("file_modified < last").select(F.lit(kind).alias("kind"), "source_file", "file_modified"))
    return found[0].unionByName(found[1])


def withdraw_delivery_job(spark: SparkSession, tables_dir: str, deliveries: DataFrame | None = None, run: Run = DEFAULT_RUN) -> DataFrame:
    """Ingest every landed line, take back the given deliveries (by default those that a
    later one corrects), and return the curated tracking table."""
    landing, root = load_landing(spark, tables_dir), work_dir(spark, "warehouse")
    ingest_batch(spark, landing.frames, landing.sheets, Warehouse(root), run)
    withdraw_deliveries(spark, root, replaced_deliveries(landing) if deliveries is None else deliveries, run)
    return read_curated(spark, root)["game_tracking"]


def audit_steps_job(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Ingest every landed line and return the audit rows of that run."""
    landing = load_landing(spark, tables_dir)
    wh = Warehouse(work_dir(spark, "warehouse"))
    ingest_batch(spark, landing.frames, landing.sheets, wh, run)
    return tables.read_table_path(spark, wh.audit, STEP_EXECUTION_DDL)


def write_partitioned_job(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Lay the curated tracking table out by load day, clustered on game and
    object, and read it back with its ``load_date``."""
    curated = ingest_games_job(spark, tables_dir, run)
    dated = curated.withColumn("load_date", F.to_date("created_at"))
    path = work_dir(spark, "tracking_by_day")
    tables.write_partitioned(dated, path, ["load_date"], ["game_id", "trackable_object", "frame"])
    return tables.read_table_path(spark, path, GAME_TRACKING_DDL + ", load_date date")


def read_table_job(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN,
                   games_filter=None, dates=None) -> DataFrame:
    """Scan the curated tracking table by load day (the run's day by default)."""
    curated_root = work_dir(spark, "warehouse")
    landing = load_landing(spark, tables_dir)
    ingest_games(spark, landing.frames, landing.sheets, curated_root, run)
    if not games_filter and not dates:
        dates = [run.created_at.date().isoformat()]
    return tables.read_table(
        spark, Warehouse(curated_root).tracking, GAME_TRACKING_DDL, games=games_filter, dates=dates
    )


def truncate_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage both kinds of landed lines, then empty both staging tables."""
    landing = load_landing(spark, tables_dir)
    location = work_dir(spark, "staging")
    database = "staging_" + location.rsplit("-", 1)[-1]
    return tables.truncate_staging(spark, database, location, landing.frames, landing.sheets)


def upsert_game_summary_job(spark: SparkSession, tables_dir: str, cutoff: datetime | None = None,
                            run: Run = DEFAULT_RUN) -> DataFrame:
    """Build game_summary from documents before ``cutoff``, then merge the later
    documents into it; each game keeps its latest accepted delivery."""
    landing = load_landing(spark, tables_dir)
    cutoff = cutoff or midpoint_cutoff(landing.sheets)
    wh = Warehouse(work_dir(spark, "warehouse"))
    before = landing.sheets.where(F.col("file_modified") < _ntz(cutoff))
    after = landing.sheets.where(F.col("file_modified") >= _ntz(cutoff))
    empty_frames = landing.frames.limit(0)
    ingest_batch(spark, empty_frames, before, wh, run)
    ingest_batch(spark, empty_frames, after, wh, run)
    return tables.read_published(spark, wh.game_summary, GAME_SUMMARY_DDL)


def kinematics_whole_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-second kinematics job, written as a table and read back."""
    g = GameData(load_landing(spark, tables_dir))
    path = work_dir(spark, "kinematics_whole_seconds")
    kinematics.kinematics_whole_seconds(g.clean).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# A stored table transform: flatten match documents of one run into game rows.
# Bound parameters: tec_id, created_at and game_id (NULL for every game).
GAME_HEADER_TRANSFORM = """
SELECT game_id, date_time, status,
       home_team.name AS home_team_name, home_team.id AS home_team_id,
       home_team_score, away_team_score,
       away_team.id AS away_team_id, away_team.name AS away_team_name,
       ball.trackable_object AS ball_id,
       :tec_id AS tec_id, CAST(:created_at AS TIMESTAMP_NTZ) AS created_at
FROM documents
WHERE :game_id IS NULL OR game_id = :game_id
"""


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame], **params) -> DataFrame:
    """Run a stored transform with bound parameters over named views.

    Values are bound, never pasted into the text, so file names or ids cannot
    change the statement.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params)


def run_sql_job(spark: SparkSession, tables_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """The game header transform over every accepted document, latest per game."""
    docs = games.latest_documents(read_metadata(load_landing(spark, tables_dir).sheets))
    return run_sql(
        spark,
        GAME_HEADER_TRANSFORM,
        {"documents": docs},
        tec_id=run.tec_id,
        created_at=run.created_at.isoformat(sep=" "),
        game_id=None,
    )


# Expected-result SQL (DuckDB dialect) of the jobs above, for the default run.
_MIDPOINT_SQL = """(SELECT make_timestamp(epoch_us(min(file_modified))
                   + (epoch_us(max(file_modified)) - epoch_us(min(file_modified))) // 2) FROM match_sheets)"""

APPEND_TABLE_SQL = (
    GAME_SUMMARY_SQL.replace(
        "FROM match_sheets",
        f"FROM (SELECT * FROM match_sheets WHERE file_modified < {_MIDPOINT_SQL}) early",
    )
    + "\nUNION ALL\n"
    + GAME_SUMMARY_SQL
)

TRUNCATE_STAGING_SQL = """
SELECT 'tracking' AS table_name, CAST(0 AS BIGINT) AS row_count,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'match_frames') AS column_count
UNION ALL
SELECT 'metadata', CAST(0 AS BIGINT),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'match_sheets')
"""


def _fill_sql(name: str, ddl: str, rows: str) -> str:
    columns = [field.split()[0] for field in ddl.split(", ")]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{column}' AS column_name, {at} AS position, count(*) AS table_rows, "
        f"{len(columns)} AS table_columns, count(*) FILTER (WHERE {column} IS NULL) AS nulls FROM {rows}"
        for at, column in enumerate(columns, 1)
    )


LOAD_REPORT_SQL = f"""
WITH tracks AS MATERIALIZED ({CURATED_TRACKING_SQL}), summaries AS ({GAME_SUMMARY_SQL}), players AS ({GAME_PLAYERS_SUMMARY_SQL})
{_fill_sql("game_tracking", GAME_TRACKING_DDL, "tracks")}
UNION ALL
{_fill_sql("game_summary", GAME_SUMMARY_DDL, "summaries")}
UNION ALL
{_fill_sql("game_players_summary", GAME_PLAYERS_SUMMARY_DDL, "players")}
"""
