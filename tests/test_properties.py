"""Property tests against brute-force Python on generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bracketlab.functions import parsing as P
from bracketlab.operators import datasets, explore
from bracketlab.plans import runs

# Generated character names include spaces, dots, hyphens and non-ASCII letters.
NAMES = st.text(alphabet="abcxyz .-éō", min_size=1, max_size=6).filter(lambda s: s.strip() == s)
CELLS = st.lists(st.tuples(NAMES, st.integers(min_value=0, max_value=50)), min_size=0, max_size=8)


def _cell(entries, spaced):
    sep = ", " if spaced else ","
    return "{" + sep.join(f'"ultimate/{n}":{" " if spaced else ""}{c}' for n, c in entries) + "}"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(CELLS, st.booleans()), min_size=1, max_size=12))
def test_mains_match_brute_force(spark, cells):
    rows = [(i, _cell(entries, spaced)) for i, (entries, spaced) in enumerate(cells)]
    df = spark.createDataFrame(rows, "i int, x string")
    entries = P.character_entries(F.col("x"))
    got = {r["i"]: r for r in df.select("i", P.main_by_max(entries).alias("mx"),
                                        P.main_by_last_positive(entries).alias("last"),
                                        entries.alias("all")).collect()}
    for i, (cell, _) in enumerate(cells):
        positive = [(n, c) for n, c in cell if c > 0]
        assert [(e["character"], e["played"]) for e in got[i]["all"]] == list(cell)
        if not positive:
            assert got[i]["mx"] is None and got[i]["last"] is None
            continue
        best = min(positive, key=lambda e: (-e[1], e[0].encode("utf-8")))
        assert (got[i]["mx"]["character"], got[i]["mx"]["played"]) == best
        assert (got[i]["last"]["character"], got[i]["last"]["played"]) == positive[-1]


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=0, max_value=60))
def test_raising_threshold_never_adds_rows(spark, data_dir, low, step):
    sets = runs.clean_sets(spark, f"{data_dir}/sf0.001")
    a = datasets.labelled_sets(sets, low).count()
    b = datasets.labelled_sets(sets, low + step).count()
    assert b <= a
    kept_sets = explore.count_frequent_winner_sets(runs.clean_tournaments(spark, f"{data_dir}/sf0.001"),
                                                   sets, low).first()["n"]
    ts = datasets.tournament_sets(runs.clean_tournaments(spark, f"{data_dir}/sf0.001"), sets)
    per = datasets.count_wins(ts).where(F.col("winner_id").isNotNull() & (F.col("wins") >= low))
    assert kept_sets == ts.join(per.select("winner_id"), "winner_id", "left_semi").count()


def test_sample_ignores_partitioning(spark, data_dir):
    sets = runs.clean_sets(spark, f"{data_dir}/sf0.01")
    a = [r["id"] for r in explore.sample_sets(sets, 50).collect()]
    b = [r["id"] for r in explore.sample_sets(sets.repartition(17), 50).collect()]
    assert a == b and len(a) == 50


def test_exploded_max_equals_main(spark, data_dir):
    folder = f"{data_dir}/odd"
    long = runs.explode_character_counts(spark, folder).where("played > 0")
    top = long.groupBy("player_id").agg(F.max("played").alias("top"))
    mains = runs.main_characters(spark, folder)
    assert mains.join(top, "player_id").where(F.col("played") != F.col("top")).count() == 0
    assert mains.count() == top.count()
