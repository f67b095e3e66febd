"""Exploration queries over the cleaned tables: lookups, win counts, thresholds,
previews and repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.functions.hashing import DEFAULT_SEED, seeded_md5
from bracketlab.operators.cleaning import CLEANED_TABLES_CTE
from bracketlab.operators.datasets import count_wins, frequent_winners, tournament_sets


def player_lookup(profiles: DataFrame, player_id: str) -> DataFrame:
    """The profile of one player, matched as exact text (pushed down to the scan)."""
    return profiles.where(F.col("player_id") == F.lit(player_id))


def player_wins(tournaments: DataFrame, sets: DataFrame, player_id: str) -> DataFrame:
    """Every tournament-joined set won by one player.

    The predicate is on the set side, so Catalyst pushes it below the join.
    """
    return tournament_sets(tournaments, sets.where(F.col("winner_id") == F.lit(player_id)))


def count_frequent_winners(sets: DataFrame, min_wins: int = 100) -> DataFrame:
    """One row: how many winner ids have at least ``min_wins`` wins."""
    return frequent_winners(sets, min_wins).agg(F.count(F.lit(1)).alias("n"))


def count_frequent_winner_sets(tournaments: DataFrame, sets: DataFrame, min_wins: int = 20) -> DataFrame:
    """One row: how many tournament-joined sets are won by winners with at least
    ``min_wins`` wins among those sets. The per-winner counts are summed, so no join
    back to the sets is needed."""
    wins = count_wins(tournament_sets(tournaments, sets).select("winner_id"))
    kept = wins.where(F.col("winner_id").isNotNull() & (F.col("wins") >= min_wins))
    return kept.agg(F.coalesce(F.sum("wins"), F.lit(0)).cast("bigint").alias("n"))


def count_distinct_winners(sets: DataFrame) -> DataFrame:
    """One row: distinct winner_id values, NULL counting as one value."""
    return sets.select("winner_id").distinct().agg(F.count(F.lit(1)).alias("n"))


def wins_per_player(players: DataFrame, sets: DataFrame) -> DataFrame:
    """Every known player with their set wins, 0 when they never won."""
    wins = count_wins(sets).where(F.col("winner_id").isNotNull())
    joined = players.select("player_id").join(wins, F.col("player_id") == F.col("winner_id"), "left")
    return joined.select("player_id", F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"))


def players_with_many_wins(players: DataFrame, sets: DataFrame, more_than: int = 17) -> DataFrame:
    """One row: known players with strictly more than ``more_than`` wins."""
    return (wins_per_player(players, sets).where(F.col("wins") > more_than)
            .agg(F.count(F.lit(1)).alias("n")))


def players_with_few_wins(players: DataFrame, sets: DataFrame, below: int = 20) -> DataFrame:
    """Known players with strictly fewer than ``below`` wins, zero included."""
    return wins_per_player(players, sets).where(F.col("wins") < below)


def preview_sets(sets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sets with the smallest id (a distributed top-k, not a full sort)."""
    return sets.orderBy("id").limit(n)


def sample_sets(sets: DataFrame, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` sets with the smallest seeded MD5 of their id.

    The hash depends only on seed and id, so the sample is the same on any
    cluster and partitioning; the top-k keeps ``n`` rows per task at most.
    """
    keyed = sets.withColumn("__h", seeded_md5(F.col("id"), seed))
    return keyed.orderBy("__h", "id").limit(n).drop("__h")


# Reference SQL (DuckDB dialect) at the parameters the query entry points use by
# default; see ``cleaning.CLEANED_TABLES_CTE`` for the shared definitions.
PLAYER_LOOKUP_SQL = CLEANED_TABLES_CTE + """
SELECT player_id, country, character, played FROM profiles WHERE player_id = '4096'
"""

PLAYER_WINS_SQL = CLEANED_TABLES_CTE + "SELECT * FROM tournament_sets WHERE winner_id = '4096'"

COUNT_WINS_SQL = CLEANED_TABLES_CTE + "SELECT winner_id, wins FROM count_wins"

FREQUENT_WINNERS_SQL = CLEANED_TABLES_CTE + """
SELECT winner_id, wins FROM count_wins WHERE winner_id IS NOT NULL AND wins >= 20
"""

COUNT_FREQUENT_WINNERS_SQL = CLEANED_TABLES_CTE + """
SELECT count(*) AS n FROM count_wins WHERE winner_id IS NOT NULL AND wins >= 100
"""

COUNT_FREQUENT_WINNER_SETS_SQL = CLEANED_TABLES_CTE + """
SELECT count(*) AS n FROM tournament_sets
WHERE winner_id IN (SELECT winner_id FROM tournament_sets WHERE winner_id IS NOT NULL
                    GROUP BY winner_id HAVING count(*) >= 20)
"""

COUNT_DISTINCT_WINNERS_SQL = CLEANED_TABLES_CTE + """
SELECT count(*) AS n FROM (SELECT DISTINCT winner_id FROM clean_sets)
"""

_WINS_PER_PLAYER = """
SELECT p.player_id, coalesce(c.wins, 0) AS wins
FROM clean_players p LEFT JOIN count_wins c ON c.winner_id = p.player_id
"""

WINS_PER_PLAYER_SQL = CLEANED_TABLES_CTE + _WINS_PER_PLAYER

PLAYERS_WITH_MANY_WINS_SQL = CLEANED_TABLES_CTE + f"""
SELECT count(*) AS n FROM ({_WINS_PER_PLAYER}) WHERE wins > 17
"""

PLAYERS_WITH_FEW_WINS_SQL = CLEANED_TABLES_CTE + f"""
SELECT * FROM ({_WINS_PER_PLAYER}) WHERE wins < 20
"""

PREVIEW_SETS_SQL = CLEANED_TABLES_CTE + "SELECT * FROM clean_sets ORDER BY id LIMIT 20"

SAMPLE_SETS_SQL = CLEANED_TABLES_CTE + """
SELECT id, tournament_key, p1_id, p2_id, p1_score, p2_score, location_names, best_of, winner_id
FROM clean_sets ORDER BY md5('606161690:' || CAST(id AS VARCHAR)), id LIMIT 100
"""
