"""Batch ingest: landed lines to curated tables, safely re-runnable.

One call handles every landed file of a batch at once:

1. validate lines (accepted or quarantined with a reason);
2. back up accepted lines, unflattened, to the raw zone, each delivery once;
3. rebuild the curated tables of every game the batch touches from the raw
   zone, so a game's rows always reflect the union of all deliveries seen;
4. append audit rows per file and step, after the data writes.

Rebuilding from the raw zone is what makes reruns, repeats and overlapping or
out-of-order batches converge to the same tables as one run over their union.
The work per batch is proportional to the games it touches, not to the
history stored.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions.clock import parse_clock
from pitchlab.lineage import Run
from pitchlab.operators import games, tracking
from pitchlab.operators.monitoring import INGEST_STEPS, WITHDRAWAL_STEP
from pitchlab.operators.sizing import small_side
from pitchlab.plans.workspace import checkpoint
from pitchlab.schemas import (
    GAME_PLAYERS_SUMMARY_DDL,
    GAME_SUMMARY_DDL,
    GAME_TRACKING_DDL,
    STEP_EXECUTION_DDL,
    column_names,
)
from pitchlab.sources.landing import file_name, read_metadata, read_tracking, rejected_lines
from pitchlab.sources.tables import (
    BUCKET_COLUMN,
    GAME_WRITE_SPREAD,
    append_new_deliveries,
    backup_raw,
    compact_published,
    of_games,
    publish_games,
    read_published,
    table_exists,
)


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the curated, raw, quarantine and monitoring zones."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def withdrawals(self) -> str:
        return f"{self.root}/monitoring/withdrawn_deliveries"

    @property
    def tracking(self) -> str:
        return f"{self.root}/curated/game_tracking"

    @property
    def game_summary(self) -> str:
        return f"{self.root}/curated/game_summary"

    @property
    def game_players_summary(self) -> str:
        return f"{self.root}/curated/game_players_summary"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/rejected_lines"

    @property
    def audit(self) -> str:
        return f"{self.root}/monitoring/step_execution"


def batch_files(frames: DataFrame, sheets: DataFrame) -> DataFrame:
    """Distinct landed files of a batch as ``kind/name`` (audit granularity)."""
    t = frames.select(F.concat(F.lit("tracking/"), file_name("source_file")).alias("filename_source"))
    m = sheets.select(F.concat(F.lit("metadata/"), file_name("source_file")).alias("filename_source"))
    return t.unionByName(m).distinct()


def input_files(spark: SparkSession, frames: DataFrame, sheets: DataFrame) -> DataFrame:
    """The files that a batch reads as ``kind/name``, without reading them."""
    names = {
        (f"{kind}/{path.rsplit('/', 1)[-1]}",)
        for kind, df in (("tracking", frames), ("metadata", sheets)) for path in df.inputFiles()
    }
    return spark.createDataFrame(sorted(names), "filename_source string")


def audit_rows(files: DataFrame, run: Run, timings: list[tuple[int, str, str, float]]) -> DataFrame:
    """One audit row per file and finished or failed step."""
    steps = F.array(
        *[
            F.struct(
                F.lit(i).cast("bigint").alias("step_id"),
                F.lit(n).alias("step_name"),
                F.lit(s).alias("status"),
                F.lit(float(max(t, 0.0))).alias("execution_time"),
            )
            for i, n, s, t in timings
        ]
    )
    return files.select("filename_source", F.inline(steps)).select(
        run.tec_id_col().alias("tec_id"),
        run.created_at_col().alias("tec_date"),
        "step_name",
        "step_id",
        "status",
        "execution_time",
        "filename_source",
    )


def _publish_curated(lines: DataFrame, docs: DataFrame, wh: Warehouse, run: Run,
                     line_games: DataFrame | None = None, doc_games: DataFrame | None = None) -> None:
    """Build the curated tables from accepted lines and documents, replacing the
    given games, or without them every game."""
    publish_games(games.game_summary(docs, run), wh.game_summary, doc_games)
    publish_games(games.game_players_summary(docs, run), wh.game_players_summary, doc_games)
    lines = lines.withColumn("clock_us", parse_clock("timestamp"))
    curated = tracking.game_tracking(tracking.kept_lines(lines, GAME_WRITE_SPREAD), run)
    publish_games(curated.sortWithinPartitions("game_id", "trackable_object", "frame"), wh.tracking, line_games, by_game=True)


DELIVERY = ["source_file", "file_modified"]
WITHDRAWAL_DDL = "kind string, source_file string, file_modified timestamp_ntz, number bigint, withdrawn boolean"


def _log_withdrawals(deliveries: DataFrame, wh: Warehouse, withdrawn: bool) -> None:
    """Note that deliveries (``kind`` and file columns) are withdrawn, or have landed again."""
    spark, last = deliveries.sparkSession, 0
    if table_exists(spark, wh.withdrawals):
        last = spark.read.schema(WITHDRAWAL_DDL).parquet(wh.withdrawals).agg(F.max("number")).first()[0] or 0
    entries = deliveries.select("kind", *DELIVERY, F.lit(last + 1).cast("bigint").alias("number"), F.lit(withdrawn).alias("withdrawn"))
    entries.coalesce(1).write.mode("append").parquet(wh.withdrawals)


def withdrawn_deliveries(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The deliveries that were withdrawn and have not landed again since."""
    if not table_exists(spark, wh.withdrawals):
        return spark.createDataFrame([], WITHDRAWAL_DDL).select("kind", *DELIVERY)
    log = spark.read.schema(WITHDRAWAL_DDL).parquet(wh.withdrawals)
    return log.groupBy("kind", *DELIVERY).agg(F.max_by("withdrawn", "number").alias("withdrawn")).where("withdrawn").drop("withdrawn")


def _stored_lines(spark: SparkSession, wh: Warehouse, kind: str) -> DataFrame:
    """The raw backup of one kind, without withdrawn deliveries."""
    stored = spark.read.parquet(f"{wh.raw}/{kind}").withColumn("game_id", F.col("game_id").cast("bigint"))
    if not table_exists(spark, wh.withdrawals):
        return stored
    gone = withdrawn_deliveries(spark, wh).where(F.col("kind") == kind).select(*DELIVERY)
    return stored.join(small_side(gone), DELIVERY, "left_anti").select(*stored.columns)


def withdraw_deliveries(spark: SparkSession, root: str, deliveries: DataFrame, run: Run) -> None:
    """Take back faulty deliveries after they were loaded, as if they had never landed.

    ``deliveries`` names them by ``kind``, ``source_file`` and ``file_modified``. The
    games they touched are built again from the other deliveries in the raw backup, so
    frames and documents that they had replaced return; other games stay as they are. The
    backup keeps withdrawn lines, but no later rebuild uses them. A delivery that lands
    again counts again. Each withdrawal leaves an audit row.
    """
    wh, began = Warehouse(root), time.perf_counter()
    asked = checkpoint(deliveries.select("kind", *DELIVERY).distinct().join(withdrawn_deliveries(spark, wh), ["kind", *DELIVERY], "left_anti"))
    if asked.isEmpty():
        return
    touched = {
        kind: checkpoint(
            spark.read.parquet(f"{wh.raw}/{kind}").join(asked.where(F.col("kind") == kind), DELIVERY, "left_semi").select("game_id").distinct()
        )
        for kind in ("tracking", "metadata")
    }
    _log_withdrawals(asked, wh, withdrawn=True)
    lines, docs = (of_games(_stored_lines(spark, wh, kind), touched[kind]) for kind in ("tracking", "metadata"))
    _publish_curated(lines, docs.drop(BUCKET_COLUMN), wh, run, touched["tracking"], touched["metadata"])
    files = asked.select(F.concat_ws("/", "kind", file_name("source_file")).alias("filename_source"))
    append_new_audit(spark, audit_rows(files, run, [(WITHDRAWAL_STEP, "withdrawing delivery", "success", time.perf_counter() - began)]), wh)


def rebuild_from_backup(spark: SparkSession, root: str, run: Run) -> DataFrame:
    """Replace every curated table with what the raw backup alone gives, and
    return the curated tracking table read back.

    For use after a transform has changed or a curated table is lost. Landed
    files are not read, the raw tables stay as they are, and no earlier curated
    row counts any more. A rebuild that was stopped is simply run again.
    """
    wh = Warehouse(root)
    docs, lines = _stored_lines(spark, wh, "metadata").drop(BUCKET_COLUMN), _stored_lines(spark, wh, "tracking")
    _publish_curated(lines, docs, wh, run)
    return read_published(spark, wh.tracking, GAME_TRACKING_DDL)


def _rebuild_games(spark: SparkSession, wh: Warehouse, batch_tracking: DataFrame,
                   batch_metadata: DataFrame, run: Run) -> None:
    """Recompute the curated tables of every game the batch touches from the
    stored raw lines of those games plus the batch's own accepted lines.

    Repeats of a stored delivery are harmless: deduplication keeps one line
    per frame and one document per game either way.
    """
    def with_stored(batch: DataFrame, kind: str) -> DataFrame:
        if not table_exists(spark, f"{wh.raw}/{kind}"):
            return batch
        return of_games(_stored_lines(spark, wh, kind), batch).select(*batch.columns).unionByName(batch)

    if table_exists(spark, wh.withdrawals):
        landed = [batch.select(F.lit(kind).alias("kind"), *DELIVERY) for kind, batch in (("tracking", batch_tracking), ("metadata", batch_metadata))]
        again = checkpoint(withdrawn_deliveries(spark, wh).join(landed[0].union(landed[1]), ["kind", *DELIVERY], "left_semi"))
        if not again.isEmpty():
            _log_withdrawals(again, wh, withdrawn=False)
    lines = with_stored(batch_tracking.drop("clock_us"), "tracking")
    docs = with_stored(batch_metadata, "metadata")
    _publish_curated(lines, docs, wh, run, batch_tracking, batch_metadata)


def ingest_batch(spark: SparkSession, frames: DataFrame, sheets: DataFrame, wh: Warehouse,
                 run: Run, broken: DataFrame | None = None) -> None:
    """Load one batch of landed lines (both kinds) into the warehouse.

    ``broken`` holds quarantine rows of lines that could not be parsed.
    Steps are timed and audited in order; a failing step is recorded as
    ``failed`` and ends the run's audit rows before the error is raised.
    """
    # Until the input is read, its files are known by their paths only.
    files = input_files(spark, frames, sheets)
    state: dict[str, DataFrame] = {}

    def extract():
        # Each write below reads only the columns that it needs. Kept in memory, nested
        # lines would take many times the room of their files.
        nonlocal files
        state["frames"], state["sheets"] = frames, sheets
        files = checkpoint(batch_files(frames, sheets))

    def stage():
        state["tracking"] = read_tracking(state["frames"])
        state["metadata"] = read_metadata(state["sheets"])
        rejected = rejected_lines(state["frames"], state["sheets"])
        rejected = rejected if broken is None else rejected.unionByName(broken)
        append_new_deliveries(rejected, wh.quarantine, ["kind"])

    def transform():
        _rebuild_games(spark, wh, state["tracking"], state["metadata"], run)

    def back_up():
        backup_raw(state["tracking"], state["metadata"], wh.raw)

    def clear():
        state.clear()

    def retire():
        # Batch input is read in place and stays there; streaming jobs copy their files to an archive.
        return None

    actions = {10: extract, 20: stage, 30: transform, 40: back_up, 50: clear, 60: retire}
    timings: list[tuple[int, str, str, float]] = []
    for step_id, name in INGEST_STEPS:
        t0 = time.perf_counter()
        try:
            actions[step_id]()
        except Exception:
            timings.append((step_id, name, "failed", time.perf_counter() - t0))
            append_new_audit(spark, audit_rows(files, run, timings), wh)
            raise
        timings.append((step_id, name, "success", time.perf_counter() - t0))
    append_new_audit(spark, audit_rows(files, run, timings), wh)


def append_new_audit(spark: SparkSession, rows: DataFrame, wh: Warehouse) -> None:
    """Append audit rows; earlier runs' rows are never replaced."""
    rows.select(*column_names(STEP_EXECUTION_DDL)).write.mode("append").parquet(wh.audit)


def ingest_games(spark: SparkSession, frames: DataFrame, sheets: DataFrame, root: str,
                 run: Run) -> DataFrame:
    """Run one batch and return the curated tracking table read back."""
    wh = Warehouse(root)
    ingest_batch(spark, frames, sheets, wh, run)
    return read_published(spark, wh.tracking, GAME_TRACKING_DDL)


def read_curated(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The warehouse's curated tables, with their declared columns."""
    wh = Warehouse(root)
    return {
        "game_tracking": read_published(spark, wh.tracking, GAME_TRACKING_DDL),
        "game_summary": read_published(spark, wh.game_summary, GAME_SUMMARY_DDL),
        "game_players_summary": read_published(spark, wh.game_players_summary, GAME_PLAYERS_SUMMARY_DDL),
    }


def compact_curated(spark: SparkSession, root: str) -> list[str]:
    """Store each game's current rows once in all three curated tables, for fast reads after many loads.

    Returns the folders of replaced versions that earlier processes wrote; they are not removed.
    """
    wh = Warehouse(root)
    return [
        *compact_published(spark, wh.tracking, GAME_TRACKING_DDL, ["trackable_object", "frame"], by_game=True),
        *compact_published(spark, wh.game_summary, GAME_SUMMARY_DDL, []),
        *compact_published(spark, wh.game_players_summary, GAME_PLAYERS_SUMMARY_DDL, ["player_id"]),
    ]
