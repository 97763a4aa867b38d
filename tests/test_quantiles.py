"""Approximate percentiles stay within the promised rank error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pitchlab.plans import reports


def _rank_errors(values, result, keys, value_col, quantiles, tolerance):
    """For every group and quantile, the distance between the reported value's
    rank interval and ceil(q * n), minus the allowed tolerance (must be <= 0)."""
    out = []
    for col, q in quantiles:
        j = values.join(result.select(*keys, F.col(col).alias("_p"), "_n"), keys)
        ranks = j.groupBy(*keys, "_p", "_n").agg(
            F.sum(F.when(F.col(value_col) < F.col("_p"), 1).otherwise(0)).alias("below"),
            F.sum(F.when(F.col(value_col) <= F.col("_p"), 1).otherwise(0)).alias("upto"),
        )
        for r in ranks.collect():
            target = math.ceil(q * r["_n"])
            lo, hi = r["below"] + 1, r["upto"]
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            out.append(gap - tolerance(r["_n"]))
    return out


def test_speed_percentiles(spark, small_tables):
    kin = reports.kinematics_report(spark, small_tables).where(F.col("speed").isNotNull())
    res = reports.speed_percentiles_report(spark, small_tables).withColumnRenamed("samples", "_n")
    keys = ["game_id", "trackable_object"]
    errors = _rank_errors(kin, res, keys, "speed", [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)],
                          lambda n: max(1, math.ceil(0.01 * n)))
    assert errors and max(errors) <= 0


def test_spread_quantiles(spark, small_tables):
    spread = reports.team_spread_report(spark, small_tables).where(F.col("mean_distance").isNotNull())
    res = reports.spread_quantiles_report(spark, small_tables).withColumnRenamed("frames", "_n")
    keys = ["game_id", "team_id"]
    errors = _rank_errors(spread, res, keys, "mean_distance", [("p10", 0.1), ("p50", 0.5), ("p90", 0.9)],
                          lambda n: max(1, 0.01 * n))
    assert errors and max(errors) <= 0


def test_role_classifier_beats_majority(spark, data_dir):
    import os

    from pitchlab.models.roles import role_accuracy

    tables = os.path.join(data_dir, "sf0.1")
    pred = reports.role_classifier_report(spark, tables)
    acc = role_accuracy(pred).first()
    assert acc["players"] > 0 and acc["accuracy"] >= 0.7
    majority = pred.groupBy("actual_role").count().agg(F.max("count")).first()[0] / acc["players"]
    assert acc["accuracy"] > majority


def test_order_trajectories_is_a_sorted_permutation(spark, small_tables):
    rows = reports.order_trajectories_report(spark, small_tables).collect()
    seqs = sorted(r.seq for r in rows)
    assert seqs == list(range(1, len(rows) + 1))
    big = float("inf")
    keyed = sorted(rows, key=lambda r: r.seq)
    sort_key = [tuple((big if v is None else v) for v in (r.game_id, r.team_id, r.player_id)) +
                ((r.timestamp is None, r.timestamp or ""),) +
                tuple((big if v is None else v) for v in (r.frame, r.track_id)) for r in keyed]
    assert sort_key == sorted(sort_key)
