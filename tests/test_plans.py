"""Physical plans: no Python evaluation, no Cartesian products, few exchanges."""

from __future__ import annotations

from itertools import takewhile

from pitchlab.lineage import DEFAULT_RUN
from pitchlab.operators import kinematics, repair, spacing, tracking
from pitchlab.plans import jobs, reports
from pitchlab.sources.landing import load_landing, read_tracking


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(text: str) -> int:
    return text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning")


def test_kinematics_has_two_shuffles_and_no_python(spark, small_tables):
    text = plan_text(reports.kinematics_report(spark, small_tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    # One shuffle deduplicates frames; one orders each object's samples.
    # The small document side adds its own per-game shuffle.
    assert shuffles(text) <= 3, text


def test_frame_local_reports_do_not_join_samples(spark, small_tables):
    for fn in (reports.pair_distances_report, reports.team_spread_report,
               reports.nearest_opponent_report, reports.ball_distance_report):
        text = plan_text(fn(spark, small_tables))
        assert "SortMergeJoin" not in text, fn.__name__
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, small_tables):
    text = plan_text(reports.possession_share_report(spark, small_tables))
    frames_scan = [line for line in text.splitlines() if "match_frames" in line]
    assert frames_scan and all("image_corners_projection" not in line for line in frames_scan)
    assert "PushedFilters: [IsNotNull(frame)" in text


def test_pivot_holds_the_positions_of_the_requested_ids(spark, tiny_tables):
    from pitchlab.plans.model import GameData
    from pitchlab.sources.landing import load_landing

    clean = GameData(load_landing(spark, tiny_tables)).clean
    ids = [row[0] for row in clean.where("track_id IS NOT NULL").groupBy("track_id").count().orderBy("track_id").take(2)]
    wide = reports.pivot_positions_report(spark, tiny_tables, track_ids=ids)
    assert wide.columns[4:] == [f"{axis}_{one}" for one in ids for axis in "xy"]
    index = ["game_id", "clock_us", "trackable_object", "frame"]
    assert wide.count() == clean.select(*index).distinct().count()
    for one in ids:
        expected = clean.where(f"track_id = {one}").selectExpr("sum(coalesce(x, 0))").first()[0]
        assert abs(wide.selectExpr(f"sum(x_{one})").first()[0] - expected) < 1e-6


def test_pivot_takes_the_commonest_track_ids_by_default(spark, tiny_tables):
    from pitchlab.plans.model import GameData
    from pitchlab.sources.landing import load_landing

    clean = GameData(load_landing(spark, tiny_tables)).clean.where("track_id IS NOT NULL")
    cells = clean.groupBy("game_id", "clock_us", "trackable_object", "frame", "track_id").agg({"x": "max"})
    sums = {row[0]: row[1] for row in cells.groupBy("track_id").agg({"max(x)": "sum"}).collect()}
    counts = {row[0]: row[1] for row in clean.groupBy("track_id").count().collect()}
    for most in (5, 50):
        expected = sorted(sorted(counts, key=lambda one: (-counts[one], one))[:most])
        wide = reports.pivot_positions_report(spark, tiny_tables, most=most)
        assert wide.columns[4:] == [f"{axis}_{one}" for one in expected for axis in "xy"]
        found = wide.selectExpr(*[f"sum(x_{one}) AS `{one}`" for one in expected]).first()
        assert any(found) and all(abs(found[str(one)] - (sums[one] or 0)) < 1e-6 for one in expected)


def test_enriched_tracking_looks_for_unmatched_players_in_the_objects_alone(spark, small_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        text = plan_text(reports.enriched_tracking_report(spark, small_tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "data:array<struct<trackable_object:bigint>>" in text


def test_pass_pressure_leaves_frames_out_before_lines_are_shuffled(spark, small_tables):
    text = plan_text(reports.pass_pressure_report(spark, small_tables))
    # What a join reads is printed after it, further to the right.
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in text.splitlines()]
    at = next(i for i, (_, line) in enumerate(lines) if "LeftSemi" in line)
    below = list(takewhile(lambda one: one[0] > lines[at][0], lines[at + 1:]))
    assert below and not any("row_number" in line for _, line in below)


def test_pivot_merges_only_objects_that_a_frame_holds_several_times(spark):
    # Positions made up for the test: one object alone, one with two tracks, two unidentified samples of one track.
    samples = "array<struct<trackable_object:bigint,track_id:bigint,x:double,y:double>>"
    held = [(1, 10, 1.0, -1.0), (2, 10, 2.0, None), (2, 11, 3.0, -3.0), (None, 11, -5.0, 4.0), (None, 11, -4.0, 3.0), (3, 12, 9.0, 9.0)]
    frames = spark.createDataFrame([(7, 40, 1, held, held)], f"game_id bigint, clock_us bigint, frame bigint, data {samples}, samples {samples}")
    wide = spacing.pivot_positions(frames, [10, 11])
    assert "pivotfirst" not in plan_text(wide)
    assert {tuple(row)[2:] for row in wide.collect()} == {
        (1, 1, 1.0, -1.0, 0.0, 0.0), (2, 1, 2.0, 0.0, 3.0, -3.0), (None, 1, 0.0, 0.0, -4.0, 4.0), (3, 1, 0.0, 0.0, 0.0, 0.0)
    }
    assert wide.count() == 4


def beneath(text: str, node: str) -> list[str]:
    """The plan's lines of what feeds the first ``node``."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in text.splitlines()]
    at = next(i for i, (_, line) in enumerate(lines) if node in line)
    return [line for _, line in takewhile(lambda one: one[0] > lines[at][0], lines[at + 1:])]


def test_lines_are_not_shuffled_to_keep_one_a_frame(spark, small_tables):
    accepted = read_tracking(load_landing(spark, small_tables).frames)
    text = plan_text(tracking.game_tracking(tracking.kept_lines(accepted), DEFAULT_RUN))
    assert "row_number" not in text and "BroadcastHashJoin" in text
    # Only the looked-up keys of repeated frames are shuffled, and they hold no samples.
    assert not any("data#" in line for line in beneath(text, "Exchange hashpartitioning"))


def test_repair_looks_up_frames_for_gaps_alone(spark):
    # Positions made up for the test: frames are numbered in tens, and object 1 is missing from the second.
    one, two = (1, 5, 0.0, 0.0, False), (2, 6, 1.0, 1.0, False)
    rows = [(7, 10, 1, 0, [one, two]), (7, 20, 1, 100_000, [two]), (7, 30, 1, 200_000, [(1, 5, 4.0, 2.0, False), two])]
    samples = "array<struct<trackable_object:bigint,track_id:bigint,x:double,y:double,is_ball:boolean>>"
    frames = spark.createDataFrame(rows, f"game_id bigint, frame bigint, period bigint, clock_us bigint, samples {samples}")
    repaired = repair.repair_tracking(frames)
    filled = repaired.where("source = 'filled'").select("frame", "trackable_object", "x", "y").collect()
    assert [tuple(row) for row in filled] == [(20, 1, 2.0, 1.0)] and repaired.count() == 6
    assert not any("Join" in line for line in beneath(repaired._jdf.queryExecution().optimizedPlan().toString(), "Generate inline"))


def test_whole_second_kinematics_shuffle_each_value_once(spark, small_tables):
    from pitchlab.plans.model import GameData

    clean = GameData(load_landing(spark, small_tables)).clean
    text = plan_text(kinematics.kinematics_whole_seconds(clean))
    assert " AS _clock" in text and not any(" AS _clock" in line for line in beneath(text, "Exchange hashpartitioning"))


def test_monthly_loads_leave_out_other_months_by_statistics(spark, tiny_tables, monkeypatch):
    scans = []
    monkeypatch.setattr(jobs, "ingest_batch", lambda _, frames, sheets, *rest: scans.extend(map(plan_text, (frames, sheets))))
    monkeypatch.setattr(jobs, "compact_curated", lambda *_: [])
    monkeypatch.setattr(jobs, "read_curated", lambda *_: {"game_tracking": None})
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        jobs.compact_tables_job(spark, tiny_tables)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scans and all("GreaterThanOrEqual(file_modified" in text and "LessThan(file_modified" in text for text in scans)
