"""Datasets built from the cleaned tables: joined set tables, win-count filters,
labelled sets and the matchup training tables.

Functions take cleaned DataFrames (``sets`` from :func:`clean_sets`, ``tournaments``
from :func:`clean_tournaments`, ``profiles`` from :func:`player_profiles`) so a
caller can pass stored tables or lazily derived ones alike.

Join strategy: the frequent-winner key set is an aggregate bounded by
``rows / min_wins``; it is broadcast only after its row count is checked. The
dimension joins (tournaments, player profiles) are left to Catalyst: a broadcast
when their estimated size is small, otherwise a sort-merge join in which AQE
splits the partitions of very active players and very large tournaments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.operators.cleaning import CLEANED_TABLES_CTE
from bracketlab.plans.joins import semi_join_keys

TOURNAMENT_SET_COLUMNS = ["cleaned_name", "country", "entrants", "online", "tournament_key",
                          "p1_id", "p2_id", "p1_score", "p2_score", "location_names", "best_of",
                          "winner_id"]
SET_COLUMNS = TOURNAMENT_SET_COLUMNS[4:]


def win_label(winner: str = "winner_id", p1: str = "p1_id") -> F.Column:
    """``P1`` when the winner is seat 1, otherwise ``P2`` (also for a winner in neither seat)."""
    return F.when(F.col(winner) == F.col(p1), F.lit("P1")).otherwise(F.lit("P2")).alias("win")


def count_wins(sets: DataFrame) -> DataFrame:
    """Sets won per winner_id, with a NULL group (counting 0) for sets without a winner."""
    return sets.groupBy("winner_id").agg(F.count("winner_id").alias("wins"))


def frequent_winners(sets: DataFrame, min_wins: int) -> DataFrame:
    """Non-null winner ids with at least ``min_wins`` wins (inclusive)."""
    return count_wins(sets).where(F.col("winner_id").isNotNull() & (F.col("wins") >= min_wins))


def keep_frequent_winners(sets: DataFrame, min_wins: int, raw_sets: DataFrame | None = None) -> DataFrame:
    """Sets whose winner is a frequent winner (a semi join, so no set is repeated).

    ``raw_sets``, the raw rows behind ``sets`` when at hand, makes the broadcast size
    check cheaper: a set's latest row carries its winner, so winners with
    ``min_wins`` raw rows are a superset of the frequent winners, and counting them
    needs one partially aggregated column instead of the deduplication.
    """
    superset = frequent_winners(raw_sets.select("winner_id"), min_wins) if raw_sets is not None else None
    return semi_join_keys(sets, frequent_winners(sets, min_wins), "winner_id", key_superset=superset)


def tournament_sets(tournaments: DataFrame, sets: DataFrame) -> DataFrame:
    """Every set with its tournament's attributes; sets of unknown tournaments drop out."""
    return with_tournament(tournaments, sets).select(*TOURNAMENT_SET_COLUMNS)


def with_tournament(tournaments: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets of known tournaments with the tournament's attributes beside their own columns."""
    return sets.join(tournaments.select(F.col("key").alias("tournament_key"), "cleaned_name", "country", "entrants", "online"),
                     "tournament_key")


def seat_view(profiles: DataFrame, seat: int) -> DataFrame:
    """A profile renamed for one seat: player<seat>_id, tag<seat>, country<seat>, ..."""
    return profiles.select(
        F.col("player_id").alias(f"player{seat}_id"), F.col("tag").alias(f"tag{seat}"),
        F.col("country").alias(f"country{seat}"), F.col("character").alias(f"character{seat}"),
        F.col("played").alias(f"played{seat}"))


def wide_matches(tournaments: DataFrame, sets: DataFrame, profiles_with_tag: DataFrame) -> DataFrame:
    """Tournament sets with the full profile of seat 2, then of seat 1.

    ``profiles_with_tag`` comes from ``player_profiles(raw, with_tag=True)``. The tournament's
    attributes come last and the players' ids are not carried twice, so that the rows stay narrow
    while they are shuffled to their players.
    """
    seated = sets.select(*SET_COLUMNS)
    for seat in (2, 1):
        profile = seat_view(profiles_with_tag, seat).withColumnRenamed(f"player{seat}_id", f"p{seat}_id")
        seated = seated.join(profile, f"p{seat}_id")
    seats = [F.col(f"p{seat}_id").alias(c) if c == f"player{seat}_id" else F.col(c)
             for seat in (2, 1) for c in seat_view(profiles_with_tag, seat).columns]
    return with_tournament(tournaments, seated).select(*TOURNAMENT_SET_COLUMNS, *seats)


def labelled_sets(sets: DataFrame, min_wins: int = 1000, with_format: bool = False,
                  raw_sets: DataFrame | None = None) -> DataFrame:
    """Sets won by frequent winners, labelled with the winning seat."""
    kept = keep_frequent_winners(sets, min_wins, raw_sets)
    cols = ["p1_id", "p2_id", "p1_score", "p2_score", "location_names"]
    if with_format:
        cols.append("best_of")
    return kept.select(*cols, win_label())


def matchup_dataset(sets: DataFrame, profiles: DataFrame, min_wins: int = 1000,
                    keep_id: bool = False, raw_sets: DataFrame | None = None) -> DataFrame:
    """Training table: both seats' mains, first round name and winning seat, for sets
    won by frequent winners whose two players both have a main.

    The frequent-winner filter runs first: it must count wins over all sets before
    the profile joins drop any.
    """
    kept = keep_frequent_winners(sets, min_wins, raw_sets)
    c1 = profiles.select(F.col("player_id").alias("pid1"), F.col("character").alias("c1"))
    c2 = profiles.select(F.col("player_id").alias("pid2"), F.col("character").alias("c2"))
    joined = (kept.join(c1, kept["p1_id"] == c1["pid1"], "inner")
              .join(c2, kept["p2_id"] == c2["pid2"], "inner"))
    cols = (["id"] if keep_id else []) + ["p1_id", "p2_id", "c1", "c2", "location_names", win_label()]
    return joined.select(*cols)


def new_matchups(sets: DataFrame, profiles: DataFrame, min_wins: int = 1000,
                 raw_sets: DataFrame | None = None) -> DataFrame:
    """Features of the sets that :func:`matchup_dataset` leaves out although both players have a
    main: those without a winner, or not won by a frequent winner."""
    superset = frequent_winners(raw_sets.select("winner_id"), min_wins) if raw_sets is not None else None
    new = semi_join_keys(sets, frequent_winners(sets, min_wins), "winner_id", how="left_anti", key_superset=superset)
    for seat in (1, 2):
        new = new.join(profiles.select(F.col("player_id").alias(f"p{seat}_id"), F.col("character").alias(f"c{seat}")),
                       f"p{seat}_id")
    return new.select("id", "p1_id", "p2_id", "c1", "c2", "location_names")


def matchup_country_dataset(sets: DataFrame, profiles: DataFrame, tournaments: DataFrame,
                            min_wins: int = 1000, raw_sets: DataFrame | None = None) -> DataFrame:
    """Matchup rows of known tournaments with tournament and player countries."""
    kept = keep_frequent_winners(sets, min_wins, raw_sets)
    p1 = profiles.select(F.col("player_id").alias("pid1"), F.col("character").alias("c1"),
                         F.col("country").alias("countryP1"))
    p2 = profiles.select(F.col("player_id").alias("pid2"), F.col("character").alias("c2"),
                         F.col("country").alias("countryP2"))
    t = tournaments.select(F.col("key").alias("t_key"), F.col("country").alias("tCountry"))
    joined = (kept.join(p1, kept["p1_id"] == p1["pid1"], "inner")
              .join(p2, kept["p2_id"] == p2["pid2"], "inner")
              .join(t, kept["tournament_key"] == t["t_key"], "inner"))
    return joined.select("tCountry", "p1_id", "p2_id", "c1", "c2", "countryP1", "countryP2",
                         "location_names", win_label())


def rare_winners(sets: DataFrame, players: DataFrame, min_wins: int = 20) -> DataFrame:
    """Known players who won at least one set but fewer than ``min_wins``.

    Players with no wins are rare too, but own no set, so they are not needed to
    decide which sets to remove.
    """
    few = count_wins(sets).where(F.col("winner_id").isNotNull() & (F.col("wins") < min_wins))
    return semi_join_keys(few, players, "winner_id", "player_id")


def without_rare_winners(sets: DataFrame, players: DataFrame, min_wins: int = 20) -> DataFrame:
    """Every set except those won by a known player with fewer than ``min_wins`` wins.

    Sets with a NULL winner, or a winner who is not a known player, stay.
    """
    return semi_join_keys(sets, rare_winners(sets, players, min_wins), "winner_id", how="left_anti")


# Reference SQL (DuckDB dialect) for the dataset queries at their default
# parameters; see ``cleaning.CLEANED_TABLES_CTE`` for the shared definitions.
PLAYER_PROFILES_SQL = CLEANED_TABLES_CTE + "SELECT player_id, country, character, played FROM profiles"

TOURNAMENT_SETS_SQL = CLEANED_TABLES_CTE + "SELECT * FROM tournament_sets"

WIDE_MATCHES_SQL = CLEANED_TABLES_CTE + """
SELECT ts.*,
       p2.player_id AS player2_id, p2.tag AS tag2, p2.country AS country2,
       p2.character AS character2, p2.played AS played2,
       p1.player_id AS player1_id, p1.tag AS tag1, p1.country AS country1,
       p1.character AS character1, p1.played AS played1
FROM tournament_sets ts
JOIN profiles p2 ON p2.player_id = ts.p2_id
JOIN profiles p1 ON p1.player_id = ts.p1_id
"""

_FREQUENT_1000 = "(SELECT winner_id FROM count_wins WHERE winner_id IS NOT NULL AND wins >= 1000)"

LABELLED_SETS_SQL = CLEANED_TABLES_CTE + f"""
SELECT p1_id, p2_id, p1_score, p2_score, location_names,
       CASE WHEN winner_id = p1_id THEN 'P1' ELSE 'P2' END AS win
FROM clean_sets WHERE winner_id IN {_FREQUENT_1000}
"""

LABELLED_SETS_WITH_FORMAT_SQL = CLEANED_TABLES_CTE + f"""
SELECT p1_id, p2_id, p1_score, p2_score, location_names, best_of,
       CASE WHEN winner_id = p1_id THEN 'P1' ELSE 'P2' END AS win
FROM clean_sets WHERE winner_id IN {_FREQUENT_1000}
"""

MATCHUP_DATASET_SQL = CLEANED_TABLES_CTE + f"""
SELECT s.p1_id, s.p2_id, a.character AS c1, b.character AS c2, s.location_names,
       CASE WHEN s.winner_id = s.p1_id THEN 'P1' ELSE 'P2' END AS win
FROM clean_sets s
JOIN profiles a ON a.player_id = s.p1_id
JOIN profiles b ON b.player_id = s.p2_id
WHERE s.winner_id IN {_FREQUENT_1000}
"""

MATCHUP_COUNTRY_DATASET_SQL = CLEANED_TABLES_CTE + f"""
SELECT t.country AS tCountry, s.p1_id, s.p2_id, a.character AS c1, b.character AS c2,
       a.country AS countryP1, b.country AS countryP2, s.location_names,
       CASE WHEN s.winner_id = s.p1_id THEN 'P1' ELSE 'P2' END AS win
FROM clean_sets s
JOIN profiles a ON a.player_id = s.p1_id
JOIN profiles b ON b.player_id = s.p2_id
JOIN clean_tournaments t ON t.key = s.tournament_key
WHERE s.winner_id IN {_FREQUENT_1000}
"""

DELETE_RARE_WINNERS_SQL = CLEANED_TABLES_CTE + """
SELECT s.* FROM clean_sets s
WHERE s.winner_id IS NULL
   OR s.winner_id NOT IN (SELECT player_id FROM clean_players)
   OR (SELECT wins FROM count_wins c WHERE c.winner_id = s.winner_id) >= 20
"""
