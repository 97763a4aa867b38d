"""Storage jobs: appends, guarded scans, raw backup, CSV export and reruns."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.lineage import Run
from pitchlab.operators import games, tracking
from pitchlab.plans.ingest import Warehouse, ingest_batch, read_curated, rebuild_from_backup, withdraw_deliveries
from pitchlab.plans.jobs import GAME_HEADER_TRANSFORM, compact_tables_job, ingest_games_job, run_sql
from pitchlab.schemas import (
    GAME_PLAYERS_SUMMARY_DDL,
    GAME_SUMMARY_DDL,
    GAME_TRACKING_DDL,
    LANDED_TRACKING_DDL,
    struct_type,
)
from pitchlab.sources import tables
from pitchlab.sources.landing import load_landing, read_metadata, read_tracking
from tests.fixtures import DELIVERED, document, frames_df, player, sample, sheets_df, tiny_game, tracking_line

RUN_A = Run("aaaaaaaaaaaaaaaaaaaa", datetime(2026, 1, 1))
RUN_B = Run("bbbbbbbbbbbbbbbbbbbb", datetime(2026, 1, 2))


def fresh() -> str:
    return tempfile.mkdtemp(prefix="pitchlab-test-")


def same_rows_without_lineage(a, b) -> bool:
    drop = [c for c in ("tec_id", "created_at", "tec_created_at") if c in a.columns]
    a, b = a.drop(*drop), b.drop(*drop)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_append_keeps_both_batches_and_refuses_other_columns(spark, small_tables):
    docs = read_metadata(load_landing(spark, small_tables).sheets)
    summary = games.game_summary(docs, RUN_A)
    path = fresh() + "/t"
    tables.append_table(summary, path, GAME_SUMMARY_DDL)
    tables.append_table(summary, path, GAME_SUMMARY_DDL)
    assert tables.read_table_path(spark, path, GAME_SUMMARY_DDL).count() == 2 * summary.count()
    with pytest.raises(ValueError):
        tables.append_table(summary.drop("status"), path, GAME_SUMMARY_DDL)
    with pytest.raises(ValueError):
        tables.append_table(summary.withColumn("game_id", F.col("game_id").cast("string")), path,
                            GAME_SUMMARY_DDL)
    assert tables.read_table_path(spark, path, GAME_SUMMARY_DDL).count() == 2 * summary.count()


def test_read_table_refuses_unfiltered_scan(spark):
    with pytest.raises(ValueError):
        tables.read_table(spark, fresh(), GAME_TRACKING_DDL)
    with pytest.raises(ValueError):
        tables.read_table(spark, fresh(), GAME_TRACKING_DDL, games=[], dates=[])


def test_backup_stores_each_delivery_once(spark, small_tables):
    landing = load_landing(spark, small_tables)
    raw = fresh()
    accepted = read_tracking(landing.frames)
    docs = read_metadata(landing.sheets)
    tables.backup_raw(accepted, docs, raw)
    first = spark.read.parquet(f"{raw}/tracking").count()
    tables.backup_raw(accepted, docs, raw)
    assert spark.read.parquet(f"{raw}/tracking").count() == first == accepted.count()
    assert spark.read.parquet(f"{raw}/metadata").count() == docs.count()


def test_csv_export_round_trip_keeps_text(spark):
    # Made-up names with commas, quotes, a line break, blanks and other scripts.
    names = ["Smith, J", 'The "Wall"', "two\nlines", "  padded  ", "Ærøskøbing 東京", ""]
    players = [player(i + 1, 1, 100 + i, short_name=n) for i, n in enumerate(names)]
    players.append(player(99, 1, 199, short_name=None))
    docs = read_metadata(sheets_df(spark, [document(10000, players)]))
    table = games.game_players_summary(docs, RUN_A)
    path = fresh() + "/export"
    tables.export_csv(table, path)
    tables.export_csv(table, path)
    back = tables.read_csv_export(spark, path, GAME_PLAYERS_SUMMARY_DDL)
    got = sorted((r.player_id, r.short_name or "") for r in back.collect())
    want = sorted((r.player_id, r.short_name or "") for r in table.collect())
    assert got == want


def test_ingest_reruns_and_split_batches_converge(spark, small_tables):
    landing = load_landing(spark, small_tables)
    once = Warehouse(fresh())
    ingest_batch(spark, landing.frames, landing.sheets, once, RUN_A)

    twice = Warehouse(fresh())
    cut = F.col("file_modified") < F.lit("2025-10-03 12:00:00").cast("timestamp_ntz")
    ingest_batch(spark, landing.frames.where(~cut), landing.sheets.where(~cut), twice, RUN_A)
    ingest_batch(spark, landing.frames, landing.sheets, twice, RUN_B)
    ingest_batch(spark, landing.frames.where(cut), landing.sheets.where(cut), twice, RUN_B)

    a, b = read_curated(spark, once.root), read_curated(spark, twice.root)
    for name in a:
        assert same_rows_without_lineage(a[name], b[name]), name
    audit = spark.read.parquet(once.audit)
    files = audit.select("filename_source").distinct().count()
    assert audit.count() == 6 * files
    assert audit.where("status = 'success' AND execution_time >= 0").count() == audit.count()


def test_a_later_delivery_without_samples_or_players_empties_the_game(spark):
    early, docs = tiny_game(spark)
    later = DELIVERED + timedelta(days=1)
    late = frames_df(spark, [tracking_line(n, f"00:00:0{n}.00", 1, n, [], modified=later) for n in (1, 2)])
    bare = sheets_df(spark, [document(10000, [], modified=later)])
    split, once = fresh(), fresh()
    ingest_batch(spark, early, docs, Warehouse(split), RUN_A)
    assert all(table.count() for table in read_curated(spark, split).values())
    ingest_batch(spark, late, bare, Warehouse(split), RUN_B)
    ingest_batch(spark, early.unionByName(late), docs.unionByName(bare), Warehouse(once), RUN_B)
    for name, table in read_curated(spark, split).items():
        assert table.count() == (name == "game_summary"), name
        assert same_rows_without_lineage(table, read_curated(spark, once)[name]), name


def test_a_run_with_unreadable_input_is_recorded_as_failed(spark):
    folder = fresh()
    with open(f"{folder}/10000_tracking.parquet", "w") as broken:
        broken.write("no table")  # made up for the test
    frames = spark.read.schema(struct_type(LANDED_TRACKING_DDL)).parquet(folder)
    wh = Warehouse(fresh())
    with pytest.raises(Exception, match="(?i)parquet"):
        ingest_batch(spark, frames, sheets_df(spark, []), wh, RUN_A)
    rows = [(row.filename_source, row.step_id, row.status) for row in spark.read.parquet(wh.audit).collect()]
    assert rows == [("tracking/10000_tracking.parquet", 10, "failed")]


def test_rebuild_replaces_all_curated_rows_from_the_backup(spark):
    frames, sheets = tiny_game(spark)
    root = fresh()
    ingest_batch(spark, frames, sheets, Warehouse(root), RUN_A)
    before = read_curated(spark, root)
    expected = {name: spark.createDataFrame(df.collect(), df.schema) for name, df in before.items()}
    # Rows of a game that the backup lacks.
    lost = before["game_tracking"].withColumn("game_id", F.lit(99999).cast("bigint"))
    tables.publish_games(lost, Warehouse(root).tracking, lost, by_game=True)
    assert read_curated(spark, root)["game_tracking"].where("game_id = 99999").count() > 0
    for _ in range(2):
        rebuild_from_backup(spark, root, RUN_B)
        for name, df in read_curated(spark, root).items():
            assert same_rows_without_lineage(df, expected[name]), name
    assert {r.tec_id for r in read_curated(spark, root)["game_tracking"].collect()} == {RUN_B.tec_id}


def test_a_change_that_was_stopped_leaves_the_earlier_rows(spark):
    path = fresh() + "/t"

    def rows(*pairs: tuple[int, int]):
        return spark.createDataFrame(list(pairs), "game_id long, value long")

    def stored() -> list[tuple]:
        return sorted(map(tuple, tables.read_published(spark, path).collect()))

    tables.publish_games(rows((1, 10), (1, 11), (2, 20)), path)
    # All rows of the next change are written, but it stopped before it was entered.
    rows((1, 99)).write.parquet(f"{path}/rows/version=vstopped")
    assert stored() == [(1, 10), (1, 11), (2, 20)]
    tables.publish_games(rows((1, 12)), path, rows((1, 0), (3, 0)))
    assert stored() == [(1, 12), (2, 20)]
    tables.publish_games(rows(), path, rows((2, 0)))
    assert stored() == [(1, 12)]
    tables.publish_games(rows((4, 40)), path)
    assert stored() == [(4, 40)]


def test_other_games_backup_is_not_read(spark, tmp_path):
    path = f"{tmp_path}/raw"
    lines = spark.createDataFrame([(g, f"{g}.json", 1, n) for g in range(5) for n in range(3)],
                                  "game_id long, source_file string, file_modified long, line_no long")
    tables.append_new_deliveries(lines, path, ["game_id"])
    read = tables.of_games(spark.read.parquet(path), lines.where("game_id = 3"))
    assert read.count() == 3
    assert "PartitionFilters: [isnotnull(game_id" in read._jdf.queryExecution().toString()
    tables.append_new_deliveries(lines.where("game_id < 2"), path, ["game_id"])
    assert spark.read.parquet(path).count() == 15


def test_backup_lines_are_written_by_the_tasks_that_read_them(spark, tmp_path):
    lines = spark.range(100).selectExpr("id % 2 AS game_id", "concat(id % 2, '.json') AS source_file", "1L AS file_modified", "id AS line_no").coalesce(1)
    tables.append_new_deliveries(lines, f"{tmp_path}/raw", ["game_id"])
    stored = spark.read.parquet(f"{tmp_path}/raw")
    assert (stored.count(), len(stored.inputFiles())) == (100, 2)


def test_lines_are_dealt_to_writers_by_the_shuffle_that_keeps_one_a_frame(spark, small_tables):
    accepted = read_tracking(load_landing(spark, small_tables).frames)
    dealt = tracking.game_tracking(tracking.kept_lines(accepted, 3), RUN_A)
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    plain = tracking.game_tracking(tracking.kept_lines(accepted), RUN_A)
    assert dealt.exceptAll(plain).isEmpty() and dealt.count() == plain.count()


def test_a_batch_is_not_held_in_memory(spark, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("the batch was held in memory"))
    root = fresh()
    ingest_batch(spark, *tiny_game(spark), Warehouse(root), RUN_A)
    assert read_curated(spark, root)["game_tracking"].count() == 5


def published_files(table) -> set[str]:
    return {path.split("/rows/")[1].split("/")[0] for path in table.inputFiles()}


def test_readers_open_only_current_versions(spark):
    path = fresh() + "/t"

    def publish(rows: list[tuple], by_game: bool = True) -> None:
        table = spark.createDataFrame(rows, "game_id long, x long")
        tables.publish_games(table, path, table, by_game=by_game)

    publish([(1, 10), (2, 20), (3, 30)])
    publish([(1, 11), (1, 12)])
    publish([(1, 13)])
    table = tables.read_published(spark, path, "game_id bigint, x bigint")
    assert sorted(map(tuple, table.collect())) == [(1, 13), (2, 20), (3, 30)]
    assert len(published_files(table)) == 2
    # The replaced game of the first version is left out by folder names, not by a join.
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "PartitionFilters: [(NOT" in plan

    unused = tables.compact_published(spark, path, "game_id bigint, x bigint", ["x"], by_game=True)
    again = tables.read_published(spark, path, "game_id bigint, x bigint")
    assert unused == [] and sorted(map(tuple, again.collect())) == [(1, 13), (2, 20), (3, 30)]
    assert spark.read.parquet(f"{path}/rows").count() == 3 and len(again.inputFiles()) == 3
    files = again.inputFiles()
    tables.compact_published(spark, path, "game_id bigint, x bigint", ["x"], by_game=True)
    assert tables.read_published(spark, path, "game_id bigint, x bigint").inputFiles() == files
    publish([(2, 21)])
    assert sorted(map(tuple, tables.read_published(spark, path, "game_id bigint, x bigint").collect())) == [(1, 13), (2, 21), (3, 30)]


def test_compaction_leaves_folders_of_other_processes(spark, monkeypatch):
    path = fresh() + "/t"
    rows = spark.createDataFrame([(1, 10)], "game_id long, x long")
    tables.publish_games(rows, path)
    monkeypatch.setattr(tables, "_written", set())
    tables.publish_games(rows, path)
    unused = tables.compact_published(spark, path, "game_id bigint, x bigint", [])
    assert len(unused) == 1 and spark.read.parquet(unused[0]).count() == 1
    assert tables.read_published(spark, path).count() == 1


def test_withdrawn_deliveries_never_happened(spark):
    later = DELIVERED + timedelta(days=3)
    source = "landing/tracking/10000_tracking.json"

    def lines(frames: list[int], x: float, modified=DELIVERED, name: str = source):
        return [tracking_line(at, f"00:00:0{at}.00", 1, at, [sample(x, 0.0, 101)], modified=modified, source=name) for at in frames]

    other = lines([1], 5.0, name="landing/tracking/20000_tracking.json")
    first, second = lines([1, 2], 1.0), lines([2, 3], 2.0, later)
    docs = sheets_df(spark, [document(10000, [], scores=(1, 1)), document(10000, [], scores=(2, 0), modified=later)])
    root = fresh()
    ingest_batch(spark, frames_df(spark, first + second + other), docs, Warehouse(root), RUN_A)

    def stored() -> list[tuple]:
        return sorted((row.game_id, row.frame, row.x) for row in read_curated(spark, root)["game_tracking"].collect())

    def withdraw(kind: str, name: str, modified) -> None:
        wanted = spark.createDataFrame([(kind, name, modified)], "kind string, source_file string, file_modified timestamp_ntz")
        withdraw_deliveries(spark, root, wanted, RUN_B)

    assert stored() == [(10000, 1, 1.0), (10000, 2, 2.0), (10000, 3, 2.0), (20000, 1, 5.0)]
    withdraw("tracking", source, later)
    withdraw("tracking", source, later)
    assert stored() == [(10000, 1, 1.0), (10000, 2, 1.0), (20000, 1, 5.0)]
    assert {row.game_id: row.tec_id for row in read_curated(spark, root)["game_tracking"].collect()} == {10000: RUN_B.tec_id, 20000: RUN_A.tec_id}
    withdraw("metadata", docs.first().source_file, later)
    assert read_curated(spark, root)["game_summary"].first().home_team_score == 1
    rebuild_from_backup(spark, root, RUN_B)
    assert stored() == [(10000, 1, 1.0), (10000, 2, 1.0), (20000, 1, 5.0)]
    assert spark.read.parquet(Warehouse(root).audit).where("step_id = 70").count() == 2
    ingest_batch(spark, frames_df(spark, second), docs.limit(0), Warehouse(root), RUN_A)
    assert stored() == [(10000, 1, 1.0), (10000, 2, 2.0), (10000, 3, 2.0), (20000, 1, 5.0)]


def test_a_stored_transform_runs_for_one_game(spark):
    docs = sheets_df(spark, [document(10000, [], scores=(2, 1)), document(20000, [], scores=(0, 3))])

    def run(game_id: int | None) -> list[tuple]:
        views = {"documents": games.latest_documents(read_metadata(docs))}
        rows = run_sql(spark, GAME_HEADER_TRANSFORM, views, tec_id=RUN_A.tec_id, created_at="2026-01-01 00:00:00", game_id=game_id)
        return sorted((row.game_id, row.home_team_score, row.away_team_score, row.tec_id, row.created_at) for row in rows.collect())

    second = (20000, 0, 3, RUN_A.tec_id, RUN_A.created_at)
    assert run(20000) == [second]
    assert run(None) == [(10000, 2, 1, RUN_A.tec_id, RUN_A.created_at), second]
    assert run(1) == []


def test_monthly_loads_compact_to_the_table_of_one_load(spark, tiny_tables):
    compacted, once = compact_tables_job(spark, tiny_tables), ingest_games_job(spark, tiny_tables)
    assert compacted.columns == once.columns and same_rows_without_lineage(compacted, once)
    assert len({path.split("/rows/")[1].split("/")[0] for path in compacted.inputFiles()}) == 1
