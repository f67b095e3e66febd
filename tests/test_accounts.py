"""Persons behind several player ids, on made-up players."""

from __future__ import annotations

from bracketlab.plans import jobs
from bracketlab.sources.raw import RawTables
from rows import T0, TOURNAMENTS, raw_frames

FOX, ROY = '{"ultimate/fox": 3}', '{"ultimate/roy": 3}'
PEOPLE = [
    (1, "10", "Team | Zed ", "FR", FOX), (2, "9", "zed", "FR", FOX), (3, "8", "ZED", "FR", ROY), (4, "7", "Zed", "NaN", FOX),
    (5, "20", "Kim", "JP", ROY), (6, "21", "x|y|kim", "JP", ROY), (7, "22", "kim", "JP", ROY),
    (8, "30", "Team |  ", "US", FOX), (9, "31", None, "US", FOX), (10, "32", "", "US", FOX),
]


def played(row_no, key, p1, p2, winner):
    return (row_no, key, p1, p2, "2", "0", '["W1"]', 3.0, winner, T0)


def test_ids_of_one_person_are_merged(spark):
    sets = [played(1, "t1", "10", "8", "10"), played(2, "t2", "8", "9", "9"), played(3, "t1", "guest", "10", None),
            # Two of the three ids called kim sat in one tournament.
            played(4, "t2", "20", "8", "20"), played(5, "t2", "7", "22", "22")]
    players, raw_sets, tournaments = raw_frames(spark, PEOPLE, sets, TOURNAMENTS)
    store = jobs.table_store(spark)
    jobs.clean_raw_files(RawTables(players=players, sets=raw_sets, tournaments=tournaments), store)
    before = sorted(map(tuple, store.read("sets").collect()), key=str)

    got = {r.player_id: (r.person_id, r.accounts) for r in jobs.merge_duplicate_players(store).collect()}
    alone = {p[1]: (p[1], 1) for p in PEOPLE}
    assert got == alone | {"10": ("10", 2), "9": ("10", 2)}
    merged = {r.id: (r.p1_id, r.p2_id, r.winner_id) for r in store.read("person_sets").collect()}
    assert merged == {1: ("10", "8", "10"), 2: ("8", "10", "10"), 3: ("guest", "10", None), 4: ("20", "8", "20"), 5: ("7", "22", "22")}
    assert sorted(map(tuple, store.read("sets").collect()), key=str) == before
    assert store.read("person_sets").columns == store.read("sets").columns
