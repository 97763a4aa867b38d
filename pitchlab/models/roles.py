"""Predict a player's listed role from where and how they move.

A nearest-centroid classifier over standardised movement features: training
computes one centroid per role with a grouped aggregate (one row per role, a
bounded vocabulary), and prediction is a single projection that measures the
distance to every centroid, so scoring needs no join and no Python code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.models.features import FEATURES, player_game_features
from pitchlab.operators.ordering import number_rows
from pitchlab.plans.workspace import checkpoint

# Feature weights: position in the attacking frame separates roles best.
# Peak speeds are left out: a single mistracked frame can multiply them.
WEIGHTS = {
    "mean_x": 3.0, "mean_y": 3.0, "mean_abs_y": 1.0, "std_x": 1.0, "std_y": 1.0,
    "p10_x": 1.0, "p90_x": 1.0, "mean_speed": 0.5,
}


class NearestCentroidRoles:
    """Fitted role centroids in standardised feature space."""

    def __init__(self, means: dict[str, float], scales: dict[str, float],
                 centroids: dict[str, dict[str, float]]):
        self.means = means
        self.scales = scales
        self.centroids = centroids

    @staticmethod
    def fit(train: DataFrame, label: str = "role") -> "NearestCentroidRoles":
        stats = train.agg(
            *[F.avg(c).alias(f"m_{c}") for c in FEATURES],
            *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES],
        ).first()
        means = {c: stats[f"m_{c}"] or 0.0 for c in FEATURES}
        scales = {c: (stats[f"s_{c}"] or 0.0) or 1.0 for c in FEATURES}
        # One row per role: the role vocabulary bounds what reaches the driver.
        rows = train.groupBy(label).agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
        centroids = {r[label]: {c: means[c] if r[c] is None else r[c] for c in FEATURES} for r in rows}
        return NearestCentroidRoles(means, scales, centroids)

    def predict(self, df: DataFrame, out: str = "predicted_role") -> DataFrame:
        """Add the role with the nearest centroid; features that are NULL do not count."""
        candidates = []
        for role, centre in sorted(self.centroids.items()):
            sq = None
            for c in FEATURES:
                diff = (F.col(c) - F.lit(centre[c])) / F.lit(self.scales[c])
                term = F.coalesce(F.lit(WEIGHTS[c]) * diff * diff, F.lit(0.0))
                sq = term if sq is None else sq + term
            candidates.append(F.struct(sq.alias("d"), F.lit(role).alias("role")))
        best = F.array_min(F.array(*candidates))
        return df.withColumn(out, best["role"])


def role_classifier(kin: DataFrame, players: DataFrame, object_teams: DataFrame,
                    summary: DataFrame) -> DataFrame:
    """Train on the earlier half of the labelled games, predict the later half.

    Labels are listed roles other than ``SUB``. Games are ordered by kick-off
    then id; the first ``ceil(n/2)`` train. Prediction uses only the game's own
    tracking, attack direction and pitch size. Every labelled player with
    kinematics gets a row, players of neither team included. The accuracy is
    reported as the observed metrics ``role_accuracy`` when the result is used.
    """
    feats = player_game_features(kin, object_teams, summary)
    labels = (
        players.where(F.col("role_acronym").isNotNull() & (F.col("role_acronym") != "SUB"))
        .where(F.col("trackable_object").isNotNull())
        .groupBy("game_id", "trackable_object")
        .agg(
            F.min_by("role_acronym", "player_id").alias("role"),
            F.min("player_id").alias("player_id"),
        )
    )
    # Player-game rows are few (a squad per game); store them for the passes below.
    labelled = checkpoint(feats.join(labels, ["game_id", "trackable_object"]))
    games = (
        labelled.select("game_id").distinct()
        .join(summary.select("game_id", "date_time"), "game_id", "left")
    )
    ranked = number_rows(games, [F.asc_nulls_last("date_time"), F.asc("game_id")], checkpoint, "rank")
    n = ranked.count()
    schema = ("game_id bigint, trackable_object bigint, player_id bigint, predicted_role string, "
              "actual_role string")
    if n < 2:
        return kin.sparkSession.createDataFrame([], schema)
    split = ranked.select("game_id", (F.col("rank") <= F.lit(math.ceil(n / 2))).alias("_train"))
    both = labelled.join(split, "game_id")
    train = both.where("_train")
    test = both.where("NOT _train")
    model = NearestCentroidRoles.fit(train)
    predictions = model.predict(test).select(
        "game_id", "trackable_object", "player_id", "predicted_role",
        F.col("role").alias("actual_role"),
    )
    return predictions.observe("role_accuracy", *_accuracy())


def _accuracy() -> list[Column]:
    right = F.when(F.col("predicted_role") == F.col("actual_role"), 1.0).otherwise(0.0)
    return [F.count(F.lit(1)).alias("players"), F.avg(right).alias("accuracy")]


def role_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of predictions equal to the listed role."""
    return predictions.agg(*_accuracy())
