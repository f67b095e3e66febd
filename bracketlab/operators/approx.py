"""Aggregates for very large result sets: sketches where an error bound allows them.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
``percentile_approx`` keep fixed-size sketches, so their partial aggregates merge
across tasks without ever collecting a group's values. Per-player opponent counts
are exact (see :func:`approx_distinct_opponents`), and the top winners come from an
exact, partially aggregated count with a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.operators.datasets import count_wins

# Relative standard deviation of the HyperLogLog++ sketch: 2% keeps a large
# distinct count well inside a 5% bound.
DISTINCT_RSD = 0.02
# percentile_approx accuracy: rank error at most 1/accuracy of the input size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players(sets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated distinct non-null ids seated in any set."""
    seated = sets.select(F.explode(F.array("p1_id", "p2_id")).alias("pid"))
    return seated.agg(F.approx_count_distinct("pid", rsd).cast("double").alias("players"))


def approx_distinct_opponents(sets: DataFrame) -> DataFrame:
    """Per seated id: distinct opponents (non-null, the player excluded).

    A per-player sketch cannot keep players with a handful of opponents within a
    relative error bound (register collisions shift small counts by one), so the
    count is exact: distinct (player, opponent) pairs are combined map-side and
    shuffled on both ids, which spreads a very active player over many tasks, then
    counted per player with a partial aggregate. Players whose only opponent is
    themselves or missing get 0.
    """
    pairs = sets.select(F.explode(F.array(
        F.struct(F.col("p1_id").alias("pid"), F.col("p2_id").alias("opp")),
        F.struct(F.col("p2_id").alias("pid"), F.col("p1_id").alias("opp")))).alias("m"))
    seated = pairs.select("m.pid", "m.opp").where(F.col("pid").isNotNull())
    opp = F.when(F.col("opp") != F.col("pid"), F.col("opp"))
    distinct_pairs = seated.select("pid", opp.alias("opp")).distinct()
    return distinct_pairs.groupBy(F.col("pid").alias("player_id")).agg(
        F.count("opp").cast("double").alias("opponents"))


def approx_win_count_quantiles(sets: DataFrame,
                               quantiles: tuple = (0.5, 0.9, 0.99),
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of wins per non-null winner."""
    wins = count_wins(sets).where(F.col("winner_id").isNotNull())
    qs = wins.agg(F.percentile_approx("wins", list(quantiles), accuracy).alias("w"))
    qarr = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = qs.select(F.arrays_zip(qarr.alias("quantile"), F.col("w").alias("wins")).alias("z"))
    return zipped.select(F.inline("z")).select(F.col("quantile").cast("double"),
                                                F.col("wins").cast("bigint"))


def approx_top_winners(sets: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` winners by wins.

    Wins are counted with a partially aggregated hash aggregate and the top ``k``
    is a distributed take-ordered (each task keeps ``k`` rows), so the counts are
    exact and the cost is one shuffle of per-task partial counts.
    """
    wins = count_wins(sets).where(F.col("winner_id").isNotNull())
    return (wins.orderBy(F.desc("wins"), "winner_id").limit(k)
            .select("winner_id", F.col("wins").cast("double").alias("wins")))
