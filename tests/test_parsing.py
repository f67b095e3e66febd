"""Cell parsing on hand-written cells, including malformed and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bracketlab.functions import parsing as P


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("r")).first()["r"]


@pytest.mark.parametrize("cell, expected", [
    ('{"ultimate/mario": 30, "ultimate/fox": 5}', [(1, "mario", 30), (2, "fox", 5)]),
    ('{"ultimate/mr. game & watch":2,"ultimate/mario" : 0}', [(1, "mr. game & watch", 2), (2, "mario", 0)]),
    ('{ "ultimate/ luigi ": 3 }', [(1, "luigi", 3)]),
    ('{"ultimate/a": 1, "ultimate/a": 4}', [(1, "a", 1), (2, "a", 4)]),
    ("{}", []),
    ('""', None),
    (None, None),
    ('{"ultimate/zhul": 26, "ultimate/e', None),
    ('{"ultimate/a": -1}', None),
    ('{"ultimate/a": 1.5}', None),
])
def test_character_entries(spark, cell, expected):
    got = _one(spark, P.character_entries, cell)
    if expected is None:
        assert got is None
    else:
        assert [(e["position"], e["character"], e["played"]) for e in got] == expected


@pytest.mark.parametrize("cell, by_max, last", [
    ('{"ultimate/mario": 30, "ultimate/fox": 5}', ("mario", 30), ("fox", 5)),
    ('{"ultimate/link": 7, "ultimate/kirby": 7, "ultimate/roy": 7}', ("kirby", 7), ("roy", 7)),
    ('{"ultimate/peach": 4, "ultimate/ness": 0}', ("peach", 4), ("peach", 4)),
    ('{"ultimate/yoshi": 0}', None, None),
    ('{"ultimate/Zed": 2, "ultimate/abe": 2}', ("Zed", 2), ("abe", 2)),
])
def test_main_strategies(spark, cell, by_max, last):
    def pick(fn):
        r = _one(spark, lambda c: fn(P.character_entries(c)), cell)
        return None if r is None else (r["character"], r["played"])
    assert pick(P.main_by_max) == by_max
    assert pick(P.main_by_last_positive) == last


@pytest.mark.parametrize("text, expected", [
    ("2.0", 2), ("2.7", 2), ("-1.7", -1), ("-1", -1), ("NaN", None), ("abc", None), (None, None),
    ("Infinity", None), ("99999999999", None),
])
def test_truncated_int(spark, text, expected):
    assert _one(spark, P.truncated_int, text) == expected


@pytest.mark.parametrize("text, expected", [
    ('["W1", "Winners 1"]', "W1"), ("[]", None), (None, None), ('[""]', ""),
    ('["Bracket \\"B\\" Final", "BF"]', "Bracket \\"),
])
def test_first_quoted(spark, text, expected):
    assert _one(spark, P.first_quoted, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("NaN", None), ("", None), (None, None), ("NA", "NA"), ("nan", "nan"), (" US", " US"), ("N/A", "N/A"),
])
def test_null_if_missing(spark, text, expected):
    assert _one(spark, P.null_if_missing, text) == expected


def test_float_or_null(spark):
    df = spark.createDataFrame([(3.0,), (float("nan"),), (None,)], "x double")
    got = [r["r"] for r in df.select(P.float_or_null(F.col("x")).alias("r")).collect()]
    assert got == [3.0, None, None]


@pytest.mark.parametrize("text, expected", [
    ("JP", "Japan"), ("GB", "United Kingdom"), ("jp", "jp"), (" US", " US"), (None, None), ("DE", "DE"),
])
def test_recode_country(spark, text, expected):
    assert _one(spark, P.recode_country, text) == expected


@pytest.mark.parametrize("text, state", [
    (None, "missing"), ('""', "missing"), ("{}", "missing"), ('{"ultimate/a": 1}', "ok"),
    ('{"ultimate/a": 1, "u', "malformed"), ("junk", "malformed"),
])
def test_characters_state(spark, text, state):
    assert _one(spark, P.characters_state, text) == state


def test_only_decimal_text_reads_as_a_number(spark):
    # Made-up cells that a plain cast would accept as numbers.
    df = spark.createDataFrame([(t,) for t in ("12d", "2f", "0x1p3", "2.0", " 3 ", "-1", "1e2", "NaN", "")], "t string")
    got = df.select("t", P.truncated_int(F.col("t")).alias("i"), P.numeric_or_null(F.col("t")).alias("d")).collect()
    assert [r.i for r in got] == [None, None, None, 2, 3, -1, 100, None, None]
    assert [r.d for r in got] == [None, None, None, 2.0, 3.0, -1.0, 100.0, None, None]


def test_a_cell_may_list_very_many_characters(spark):
    # A made-up cell, far longer than any player's list.
    cell = "{" + ", ".join(f'"ultimate/c{i}": {i}' for i in range(100_000)) + "}"
    df = spark.createDataFrame([(cell,), (cell[:-1],)], "x string")
    got = df.select(F.size(P.character_entries(F.col("x"))).alias("n"), P.characters_state(F.col("x")).alias("s")).collect()
    assert got[0].n == 100_000 and [r.s for r in got] == ["ok", "malformed"]
