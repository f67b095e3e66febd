"""Small raw tables built by the tests, with the odd cells the exports contain.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from bracketlab.sources.raw import PLAYER_ROWS_SCHEMA, SET_ROWS_SCHEMA, TOURNAMENT_ROWS_SCHEMA

T0 = dt.datetime(2023, 1, 1, 12, 0, 0)

PLAYERS = [
    (1, "1", "Ann", "FR", '{"ultimate/mario": 30, "ultimate/fox": 5}'),
    (2, "2", "Bo", "NaN", '{"ultimate/link": 7, "ultimate/kirby": 7, "ultimate/roy": 7}'),
    (3, "3", "Cy", "JP", '""'),
    (4, "4", "Di", "NA", '{"ultimate/peach": 4, "ultimate/ness": 0}'),
    (5, "5", "Ed", None, '{"ultimate/yoshi": 0}'),
    (6, "6", "Fa", "US", "{}"),
]

TOURNAMENTS = [
    ("t1", "Cup One", "FR", "64.0", "0", T0),
    ("t2", "Cup Two", "NaN", "8", "1", T0),
]

SETS = [
    (1, "t1", "1", "2", "2", "0", '["W1", "Winners 1"]', 3.0, "1", T0),
    (2, "t1", "2", "1", "0", "2", '["W2"]', 3.0, "1", T0),
    (3, "t2", "1", "3", "2", "1", '["GF"]', 5.0, "1", T0),
    (4, "t9", "4", "1", "1", "2", "[]", 3.0, "1", T0),
    (5, "t2", "2", "4", "2", "0", '["W1"]', 3.0, "2", T0),
    (6, "t1", "1", "4", "NaN", None, '["L1"]', None, None, T0),
    (7, "t1", "guest", "2", "2.0", "-1", '["L1"]', float("nan"), "guest", T0),
    (8, "t2", "2", "4", "2.7", "-1.7", '["L2"]', 3.0, "1", T0),
]


def raw_frames(spark, players=PLAYERS, sets=SETS, tournaments=TOURNAMENTS):
    return (spark.createDataFrame(players, PLAYER_ROWS_SCHEMA),
            spark.createDataFrame(sets, SET_ROWS_SCHEMA),
            spark.createDataFrame(tournaments, TOURNAMENT_ROWS_SCHEMA))
