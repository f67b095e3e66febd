"""Approximate aggregates against exact answers, within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bracketlab.operators import approx, datasets
from bracketlab.plans import runs


@pytest.fixture(scope="module")
def sets(spark, data_dir):
    return runs.clean_sets(spark, f"{data_dir}/odd").persist()


def test_distinct_players(sets):
    exact = sets.select(F.explode(F.array("p1_id", "p2_id")).alias("p")).where("p IS NOT NULL").distinct().count()
    est = approx.approx_distinct_players(sets).first()["players"]
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_opponents(sets):
    pairs = sets.select(F.explode(F.array(F.struct(F.col("p1_id").alias("a"), F.col("p2_id").alias("b")),
                                          F.struct(F.col("p2_id").alias("a"), F.col("p1_id").alias("b"))))
                        .alias("m")).select("m.a", "m.b").where("a IS NOT NULL")
    exact = {r["a"]: r["n"] for r in pairs.groupBy("a").agg(
        F.countDistinct(F.when(F.col("b") != F.col("a"), F.col("b"))).alias("n")).collect()}
    est = {r["player_id"]: r["opponents"] for r in approx.approx_distinct_opponents(sets).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_win_quantiles(sets):
    wins = sorted(r["wins"] for r in datasets.count_wins(sets).where("winner_id IS NOT NULL").collect())
    n = len(wins)
    for r in approx.approx_win_count_quantiles(sets).collect():
        ranks = [i + 1 for i, w in enumerate(wins) if w == r["wins"]]
        assert ranks, "the estimate must be a member of the win counts"
        assert min(abs(k - r["quantile"] * n) for k in ranks) <= 0.01 * n + 1


def test_top_winners(sets):
    exact = {r["winner_id"]: r["wins"] for r in datasets.count_wins(sets).where("winner_id IS NOT NULL").collect()}
    top = approx.approx_top_winners(sets, 100).collect()
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    assert len(top) == min(100, len(exact))
    for r in top:
        assert abs(r["wins"] - exact[r["winner_id"]]) <= 0.001 * total
        assert exact[r["winner_id"]] >= kth - 0.002 * total
    returned = {r["winner_id"] for r in top}
    assert all(w in returned for w, c in exact.items() if c > kth + 0.002 * total)
