"""Persons are joined over ids, names and birthdays, along chains of any length."""

from __future__ import annotations

import random
from datetime import date

from pitchlab.operators.registry import plain_name, player_registry

DDL = "game_id long, player_id long, team_id long, first_name string, last_name string, short_name string, birthday date"


def test_names_compare_without_case_accents_and_blanks():
    # Made-up names.
    assert plain_name(" José  María", "ÑANDÚ\t") == plain_name("jose maria", "ñandu") == "jose maria nandu"
    assert plain_name("ﬁn", "Ａ") == "fin a"
    assert plain_name(" ", "x") is None and plain_name("x", None) is None


def test_chains_of_ids_and_names(spark):
    day = date(2000, 1, 1)
    # Listing n shares its id with the next one, or its name and birthday; all of it is made up.
    rows = [(at, 100 - (at + 1) // 2, at % 3, f"Name{at // 2}", "É", f"n{at}", day) for at in range(60)]
    rows += [(1, 500, None, "Name0", " ", None, day), (2, 501, 7, "Name0", "e", None, None), (2, 501, 7, "Name0", "x", "s", None), (3, None, 1, "Name0", "É", "n", day)]
    random.Random(3).shuffle(rows)
    found = {row.person_id: row for row in player_registry(spark.createDataFrame(rows, DDL)).collect()}
    assert set(found) == {70, 500, 501}
    chain = found[70]
    assert chain.player_ids == list(range(70, 101)) and chain.team_ids == [0, 1, 2] and chain.games == 60
    assert (found[500].team_ids, found[500].display_name, found[501].games, found[501].display_name) == ([], None, 1, "s")
    assert player_registry(spark.createDataFrame([], DDL)).isEmpty()
