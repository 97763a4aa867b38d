"""Landed files: exact line numbers, broken lines, and streams that miss no delivery."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pitchlab.schemas import LANDED_TRACKING_DDL
from pitchlab.sources.landing import read_json_deliveries, read_landed_table
from pitchlab.sources.tables import read_published


def line(frame: int, x: float) -> str:
    sample = {"z": None, "y": 1.0, "x": x, "is_visible": True, "trackable_object": 7, "track_id": 1}
    return json.dumps({"timestamp": f"00:00:{frame:02d}.00", "period": 1, "frame": frame, "data": [sample]})


def land(path, lines: list[str], modified: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    os.utime(path, (modified, modified))


def test_json_lines_are_numbered_and_broken_ones_set_apart(spark, tmp_path):
    # Deliberately broken lines, made up for the test.
    lines = [line(1, 0.5), "", '{"frame": 2, "data": [', line(3, 1.5), "not json"] + [line(i % 60, 2.0) for i in range(50_000)]
    land(tmp_path / "1_tracking.json", lines, 1_700_000_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")  # The file is read in many splits.
    try:
        good, broken = read_json_deliveries(spark, str(tmp_path), "tracking")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert good.columns[:3] == ["source_file", "file_modified", "line_no"]
    numbers = [row.line_no for row in good.select("line_no").orderBy("line_no").collect()]
    assert numbers == [1, 4, *range(6, 50_006)]
    broken = broken.orderBy("line_no").collect()
    assert [(row.line_no, row.reason, row.raw_value) for row in broken] == [(3, "bad_json", lines[2]), (5, "bad_json", "not json")]


def test_landed_tables_bind_nested_fields_by_name(spark, tmp_path, tiny_tables):
    frames = read_landed_table(spark, f"{tiny_tables}/match_frames.parquet", LANDED_TRACKING_DDL)
    swapped = F.transform("data", lambda s: F.struct(*[s[name].alias(name) for name in ("x", "y", "z", "is_visible", "trackable_object", "track_id")]))
    frames.withColumn("data", swapped).write.parquet(f"{tmp_path}/t")
    again = read_landed_table(spark, f"{tmp_path}/t", LANDED_TRACKING_DDL)
    assert again.dtypes == frames.dtypes and again.exceptAll(frames).isEmpty()
