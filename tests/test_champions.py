"""Deciding finals and their champions, on made-up brackets."""

from __future__ import annotations

import datetime as dt

from bracketlab.operators import champions
from rows import PLAYERS, T0, TOURNAMENTS, raw_frames


def final(row_no, names, winner, hours, p1="1", p2="2", key="t1"):
    return (row_no, key, p1, p2, "3", "0", names, 5.0, winner, T0 + dt.timedelta(hours=hours))


def found(spark, *sets, **options):
    players, raw_sets, tournaments = raw_frames(spark, PLAYERS, list(sets), TOURNAMENTS)
    rows = champions.tournament_champions(raw_sets, tournaments, players, **options).collect()
    return {r.key: tuple(r)[1:] for r in rows}


def test_a_reset_decides(spark):
    got = found(spark, final(1, '["GF", "Grand Final"]', "1", 1), final(2, '["R9","Grand Final Reset"]', "2", 2))
    assert got == {"t1": ("Cup One", 2, "2", "Bo", "1")}


def test_a_late_correction_changes_the_champion_only(spark):
    first, reset = final(1, '["GF"]', "1", 1), final(2, '["GF2"]', "1", 2)
    assert found(spark, first, reset, final(1, '["GF"]', "2", 9)) == {"t1": ("Cup One", 2, "1", "Ann", "2")}
    assert found(spark, first, reset, final(2, '["GF2"]', "2", 9)) == {"t1": ("Cup One", 2, "2", "Bo", "1")}


def test_equal_times_go_to_the_larger_id(spark):
    assert found(spark, final(7, '["GF"]', "1", 1), final(3, '["GF"]', "2", 1))["t1"][1] == 7


def test_undecided_finals_have_no_champion(spark):
    for winner, p2 in ((None, "2"), ("5", "2"), ("1", "1")):
        assert found(spark, final(1, '["GF"]', winner, 1, p2=p2)) == {"t1": ("Cup One", 1, None, None, None)}


def test_only_whole_names_of_known_tournaments_count(spark):
    assert found(spark, final(1, '["GFX", "Semi GF"]', "1", 1), final(2, None, "1", 1), final(3, '["GF"]', "1", 1, key="t9")) == {}
    assert found(spark, final(1, '["Last"]', "guest", 1, p1="guest"), final_names=["Last"]) == {
        "t1": ("Cup One", 1, "guest", None, "2")}
