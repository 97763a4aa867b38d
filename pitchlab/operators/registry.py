"""One entry per real person, across the ids under which they were listed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.components import connected_components


def plain_name(first: str | None, last: str | None) -> str | None:
    """A name without regard to case, accents and white space; None if either part is missing or blank."""
    parts = []
    for part in (first, last):
        if part is None or not part.strip():
            return None
        bare = "".join(char for char in unicodedata.normalize("NFKD", part) if not unicodedata.category(char).startswith("M"))
        parts.append(bare.lower())
    return " ".join(" ".join(parts).split())


def player_registry(players: DataFrame) -> DataFrame:
    """Persons with all their player ids, teams and number of games.

    ``players`` are the listings of all games. Two are the same person when they share the
    player id, or the birthday and the name; chains of any length are followed. A person is
    named by their smallest player id. Each name and birthday links its ids to the smallest
    one among them, so a common name makes one link for each id, not one for each pair.
    """
    @F.pandas_udf("string")
    def named(first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([plain_name(*name) for name in zip(first, last, strict=True)], dtype=object)

    listed = players.where("player_id IS NOT NULL")
    known = listed.where("birthday IS NOT NULL").select("player_id", "birthday", "first_name", "last_name").distinct()
    names = known.select("player_id", "birthday", named("first_name", "last_name").alias("name")).dropna().distinct()
    least = names.groupBy("birthday", "name").agg(F.min("player_id").alias("b"), F.count("*").alias("ids")).where("ids > 1")
    links = names.join(least, ["birthday", "name"]).select(F.col("player_id").alias("a"), "b")
    persons = connected_components(links).withColumnRenamed("node", "player_id")
    one = F.coalesce("component", "player_id")
    return listed.join(persons, "player_id", "left").groupBy(one.alias("person_id")).agg(
        F.array_sort(F.collect_set("player_id")).alias("player_ids"),
        F.array_sort(F.collect_set("team_id")).alias("team_ids"),
        F.count_distinct("game_id").alias("games"),
        F.min("short_name").alias("display_name"),
    )
