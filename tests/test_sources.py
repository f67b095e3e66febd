"""Reading the raw exports as CSV text with RFC-4180 quoting."""

from __future__ import annotations

import csv

from bracketlab.operators import cleaning
from bracketlab.sources.raw import read_raw


def test_csv_export_round_trip(spark, scratch):
    # Made-up export rows; the characters cell holds commas and quotes, "" is the no-data text.
    rows = [
        {"#": "1", "player_id": "1", "tag": "Ann, the \"Great\"", "country": "FR",
         "characters": '{"ultimate/mario": 30, "ultimate/fox": 5}', "extra": "ignored"},
        {"#": "2", "player_id": "2", "tag": "Bo", "country": "NaN", "characters": '""', "extra": ""},
        {"#": "3", "player_id": "3", "tag": "  Cy ", "country": "", "characters": "{}", "extra": "x"},
    ]
    path = f"{scratch}/main_players.csv"
    with open(path, "w", newline="", encoding="utf-8") as fh:
        writer = csv.DictWriter(fh, fieldnames=list(rows[0]), quoting=csv.QUOTE_MINIMAL)
        writer.writeheader()
        writer.writerows(rows)
    raw = read_raw(spark, path, "player_rows", fmt="csv")
    assert raw.columns == ["row_no", "player_id", "tag", "country", "characters"]
    got = {r["player_id"]: r for r in raw.collect()}
    assert got["1"]["tag"] == 'Ann, the "Great"'
    assert got["1"]["characters"] == '{"ultimate/mario": 30, "ultimate/fox": 5}'
    assert got["2"]["characters"] == '""'
    assert got["3"]["tag"] == "  Cy "
    mains = {r["player_id"]: r["character"] for r in cleaning.main_characters(raw).collect()}
    assert mains == {"1": "mario"}


def test_set_and_tournament_exports_without_times(spark, scratch):
    # Made-up exports as older sites write them: no report or start times.
    with open(f"{scratch}/sets.csv", "w", encoding="utf-8") as file:
        file.write("#,tournament_key,winner_id,p1_id,p2_id,p1_score,p2_score,location_names,best_of\n"
                   '7,cup,1,1,2,2.0,0,"[""Final"", ""F""]",3.0\n7,cup,1,1,2,2.0,0,"[""Final"", ""F""]",3.0\n')
    with open(f"{scratch}/cups.csv", "w", encoding="utf-8") as file:
        file.write("key,cleaned_name,country,entrants,online\ncup,Cup,FR,64.0,0\n")
    sets = cleaning.clean_sets(read_raw(spark, f"{scratch}/sets.csv", "set_rows", "csv")).collect()
    assert [(r.id, r.p1_score, r.location_names, r.winner_id) for r in sets] == [(7, 2, "Final", "1")]
    cups = cleaning.clean_tournaments(read_raw(spark, f"{scratch}/cups.csv", "tournament_rows", "csv")).collect()
    assert [tuple(r) for r in cups] == [("cup", "Cup", "FR", 64, 0)]
