"""Cleaning and dataset operators on hand-worked rows (expected values worked out by hand)."""

from __future__ import annotations

from bracketlab.operators import cleaning, datasets, explore, stats
from rows import raw_frames


def _tables(spark):
    players, sets, tournaments = raw_frames(spark)
    return (cleaning.clean_players(players), cleaning.player_profiles(players),
            cleaning.clean_sets(sets), cleaning.clean_tournaments(tournaments), players)


def test_clean_tables(spark):
    players, profiles, sets, tournaments, _ = _tables(spark)
    assert {r["player_id"]: r["country"] for r in players.collect()} == {
        "1": "FR", "2": None, "3": "JP", "4": "NA", "5": None, "6": "US"}
    got = {r["id"]: (r["p1_score"], r["p2_score"], r["location_names"], r["best_of"]) for r in sets.collect()}
    assert got[4] == (1, 2, None, 3.0)
    assert got[6] == (None, None, "L1", None)
    assert got[7] == (2, -1, "L1", None)
    assert got[8] == (2, -1, "L2", 3.0)
    assert {r["key"]: (r["country"], r["entrants"], r["online"]) for r in tournaments.collect()} == {
        "t1": ("FR", 64, 0), "t2": (None, 8, 1)}
    assert {r["player_id"]: (r["character"], r["played"]) for r in profiles.collect()} == {
        "1": ("mario", 30), "2": ("kirby", 7), "4": ("peach", 4)}


def test_latest_versions_win(spark):
    import datetime as dt
    from rows import PLAYERS, SETS, TOURNAMENTS
    later = dt.datetime(2023, 2, 1)
    sets = SETS + [(1, "t1", "1", "2", "0", "2", '["W1"]', 3.0, "2", later), SETS[1]]
    players = PLAYERS + [(9, "1", "Ann2", "", '{"ultimate/fox": 9}')]
    p, s, _ = raw_frames(spark, players=players, sets=sets, tournaments=TOURNAMENTS)
    clean = {r["id"]: r["winner_id"] for r in cleaning.clean_sets(s).collect()}
    assert clean[1] == "2" and len(clean) == 8
    kept = {r["player_id"]: (r["id"], r["tag"], r["country"]) for r in cleaning.clean_players(p).collect()}
    assert kept["1"] == (9, "Ann2", None)
    mains = {r["player_id"]: r["character"] for r in cleaning.main_characters(p).collect()}
    assert mains["1"] == "fox"


def test_conflicting_tournament_rows_fail(spark):
    import pytest
    from rows import PLAYERS, SETS, TOURNAMENTS, T0
    bad = TOURNAMENTS + [("t1", "Cup One", "FR", "65", "0", T0)]
    _, _, t = raw_frames(spark, players=PLAYERS, sets=SETS, tournaments=bad)
    with pytest.raises(Exception, match="conflicting"):
        cleaning.clean_tournaments(t).collect()
    repeated = TOURNAMENTS + [TOURNAMENTS[0]]
    _, _, t = raw_frames(spark, players=PLAYERS, sets=SETS, tournaments=repeated)
    assert cleaning.clean_tournaments(t).count() == 2


def test_win_counts(spark):
    players, _, sets, _, _ = _tables(spark)
    assert {r["winner_id"]: r["wins"] for r in datasets.count_wins(sets).collect()} == {
        "1": 5, "2": 1, "guest": 1, None: 0}
    assert {r["player_id"]: r["wins"] for r in explore.wins_per_player(players, sets).collect()} == {
        "1": 5, "2": 1, "3": 0, "4": 0, "5": 0, "6": 0}
    assert explore.count_frequent_winners(sets, 2).first()["n"] == 1
    assert explore.count_distinct_winners(sets).first()["n"] == 4
    assert {r["player_id"] for r in explore.players_with_few_wins(players, sets, 2).collect()} == {
        "2", "3", "4", "5", "6"}


def test_labelled_and_filtered_sets(spark):
    players, profiles, sets, tournaments, _ = _tables(spark)
    labelled = datasets.labelled_sets(sets, min_wins=2).collect()
    assert sorted((r["p1_id"], r["p2_id"], r["win"]) for r in labelled) == sorted([
        ("1", "2", "P1"), ("2", "1", "P2"), ("1", "3", "P1"), ("4", "1", "P2"), ("2", "4", "P2")])
    kept = {r["id"] for r in datasets.without_rare_winners(sets, players, 2).collect()}
    assert kept == {1, 2, 3, 4, 6, 7, 8}
    assert datasets.tournament_sets(tournaments, sets).count() == 7


def test_wide_and_matchup(spark):
    players, profiles, sets, tournaments, raw_players = _tables(spark)
    tagged = cleaning.player_profiles(raw_players, with_tag=True)
    wide = datasets.wide_matches(tournaments, sets, tagged)
    assert len(wide.columns) == 22
    assert sorted((r["p1_id"], r["p2_id"], r["location_names"]) for r in wide.collect()) == sorted([
        ("1", "2", "W1"), ("2", "1", "W2"), ("2", "4", "W1"), ("1", "4", "L1"), ("2", "4", "L2")])
    rows = datasets.matchup_dataset(sets, profiles, min_wins=2).collect()
    assert sorted(tuple(r) for r in rows) == sorted([
        ("1", "2", "mario", "kirby", "W1", "P1"), ("2", "1", "kirby", "mario", "W2", "P2"),
        ("4", "1", "peach", "mario", None, "P2"), ("2", "4", "kirby", "peach", "L2", "P2")])
    country = datasets.matchup_country_dataset(sets, profiles, tournaments, min_wins=2).collect()
    assert sorted(((r["tCountry"] or ""), r["location_names"]) for r in country) == sorted([
        ("FR", "W1"), ("FR", "W2"), ("", "L2")])


def test_records(spark):
    _, profiles, sets, _, raw_players = _tables(spark)
    rec = {r["player_id"]: (r["sets"], r["wins"], r["losses"]) for r in stats.player_win_records(sets).collect()}
    assert rec["1"] == (5, 4, 0)
    assert rec["4"] == (4, 0, 3)
    h2h = {(r["player_a"], r["player_b"]): (r["sets"], r["a_wins"], r["b_wins"])
           for r in stats.head_to_head_records(sets).collect()}
    assert h2h[("1", "2")] == (2, 2, 0)
    assert h2h[("2", "4")] == (2, 1, 0)
    pop = {r["character"]: (r["mains"], r["players"], r["total_played"])
           for r in stats.character_popularity(raw_players).collect()}
    assert pop["mario"] == (1, 1, 30)
    assert pop["ness"] == (0, 0, 0)
    assert pop["yoshi"] == (0, 0, 0)
