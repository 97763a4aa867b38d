"""The event feed against tracking. All events and positions are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlab.operators.events import event_sync_offset


def test_sync_offset_broadcasts_no_row_per_offset(spark):
    clock = F.col("id") * 1_000_000
    feed = spark.range(3000).select(
        F.col("id").alias("event_id"), F.lit(1).cast("bigint").alias("game_id"), F.lit(1).cast("bigint").alias("period"),
        clock.alias("clock_us"), (F.col("id") % 97).cast("double").alias("x"), F.lit(0.0).alias("y"),
    )
    # The ball is where each event says, 700 ms later on tracking's clock.
    ball = feed.select("game_id", "period", F.col("event_id").alias("frame"), (F.col("clock_us") + 700_000).alias("clock_us"), "x", "y")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4m")
    try:
        rows = event_sync_offset(feed, ball).collect()
    finally:
        spark.conf.set(limit, before)
    assert [tuple(row) for row in rows] == [(1, 3000, 700, 3000, 0.0)]
