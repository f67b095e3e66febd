"""Per-player, per-pair, per-character and per-tournament statistics.

Each statistic is a hash aggregation with a map-side partial aggregate, so a
player who sits in a large share of all sets adds partial counts, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.functions import parsing as P
from bracketlab.operators.cleaning import CLEANED_TABLES_CTE, latest_player_rows


def _seats(sets: DataFrame, *extra: str) -> DataFrame:
    """One row per (set, distinct non-null seated id): player_id and ``extra`` columns."""
    ids = F.filter(F.array_distinct(F.array("p1_id", "p2_id")), lambda x: x.isNotNull())
    return sets.select(*extra, F.explode(ids).alias("player_id"))


def player_win_records(sets: DataFrame) -> DataFrame:
    """Sets played, won and lost per seated id, and the win rate over decided sets."""
    seats = _seats(sets, "winner_id")
    won = F.col("winner_id") == F.col("player_id")
    lost = F.col("winner_id").isNotNull() & (F.col("winner_id") != F.col("player_id"))
    agg = seats.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("sets"),
        F.count(F.when(won, 1)).alias("wins"),
        F.count(F.when(lost, 1)).alias("losses"))
    decided = F.col("wins") + F.col("losses")
    return agg.withColumn("win_rate", F.when(decided > 0, F.col("wins") / decided))


def head_to_head_records(sets: DataFrame) -> DataFrame:
    """Unordered pairs of different players who met: sets and wins of each side."""
    met = sets.where(F.col("p1_id").isNotNull() & F.col("p2_id").isNotNull()
                     & (F.col("p1_id") != F.col("p2_id")))
    pairs = met.select(F.least("p1_id", "p2_id").alias("player_a"),
                       F.greatest("p1_id", "p2_id").alias("player_b"), "winner_id")
    return pairs.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("sets"),
        F.count(F.when(F.col("winner_id") == F.col("player_a"), 1)).alias("a_wins"),
        F.count(F.when(F.col("winner_id") == F.col("player_b"), 1)).alias("b_wins"))


def character_matchup_table(sets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Seat-1 win rate per (seat-1 main, seat-2 main) over decided sets where both
    players have a main."""
    decided = sets.where(F.col("winner_id").isNotNull()).select("p1_id", "p2_id", "winner_id")
    c1 = profiles.select(F.col("player_id").alias("pid1"), F.col("character").alias("c1"))
    c2 = profiles.select(F.col("player_id").alias("pid2"), F.col("character").alias("c2"))
    joined = (decided.join(c1, decided["p1_id"] == c1["pid1"], "inner")
              .join(c2, decided["p2_id"] == c2["pid2"], "inner"))
    agg = joined.groupBy("c1", "c2").agg(
        F.count(F.lit(1)).alias("sets"),
        F.count(F.when(F.col("winner_id") == F.col("p1_id"), 1)).alias("p1_wins"))
    return agg.withColumn("p1_win_rate", F.col("p1_wins") / F.col("sets"))


def character_popularity(raw_players: DataFrame) -> DataFrame:
    """Per listed character: players who main it, players listing it with a positive
    count, and total sets played with it.

    One pass over the parsed cells: each entry carries its player's main, then a
    per-(character, player) aggregate feeds a per-character aggregate. No join.
    """
    latest = latest_player_rows(raw_players)
    entries = P.character_entries(F.col("characters"))
    rows = latest.select("player_id", P.main_by_max(entries)["character"].alias("main"),
                         F.explode(entries).alias("e"))
    per_player = rows.groupBy(F.col("e.character").alias("character"), "player_id").agg(
        F.sum("e.played").alias("played"),
        F.max(F.col("e.played") > 0).alias("positive"),
        F.max(F.coalesce(F.col("e.character") == F.col("main"), F.lit(False))).alias("is_main"))
    return per_player.groupBy("character").agg(
        F.count(F.when(F.col("is_main"), 1)).alias("mains"),
        F.count(F.when(F.col("positive"), 1)).alias("players"),
        F.sum("played").cast("bigint").alias("total_played"))


def secondary_characters(raw_players: DataFrame) -> DataFrame:
    """Per main character and other character: how many players of that main also play the
    other one, their share, the share among players of all further mains, and the ratio.

    The players are aggregated once to counts per pair of characters; everything after
    that works on those counts.
    """
    entries = P.character_entries(F.col("characters"))
    played = F.transform(F.filter(entries, lambda e: e["played"] > 0), lambda e: e["character"])
    players = (latest_player_rows(raw_players)
               .select(P.main_by_max(entries)["character"].alias("main"), F.array_distinct(played).alias("played"))
               .where("main IS NOT NULL"))
    # Each player's own main is among the characters played, so that pair counts the main's players.
    pairs = players.select("main", F.explode("played").alias("other")).groupBy("main", "other").agg(
        F.count(F.lit(1)).alias("players"))
    mains = pairs.where("main = other").select("main", F.col("players").alias("of_main"))
    everyone = mains.agg(F.sum("of_main")).scalar()
    usual = (pairs.groupBy("other").agg(
        F.sum(F.when(F.col("main") != F.col("other"), F.col("players"))).alias("also"),
        F.coalesce(F.sum(F.when(F.col("main") == F.col("other"), F.col("players"))), F.lit(0)).alias("own"))
        .select("other", (F.col("also") / (everyone - F.col("own"))).alias("usual_share")))
    share = F.col("players") / F.col("of_main")
    return (pairs.where("main != other").join(mains, "main").join(usual, "other")
            .select("main", "other", "players", share.alias("share"), "usual_share",
                    (share / F.col("usual_share")).alias("lift")))


def tournament_summary(tournaments: DataFrame, sets: DataFrame) -> DataFrame:
    """Per tournament: sets played and distinct seated players (0 when none)."""
    seats = sets.select("tournament_key", F.explode(F.array(
        F.struct(F.lit(1).alias("seat"), F.col("p1_id").alias("pid")),
        F.struct(F.lit(2).alias("seat"), F.col("p2_id").alias("pid")))).alias("s"))
    agg = seats.groupBy("tournament_key").agg(
        F.count(F.when(F.col("s.seat") == 1, 1)).alias("sets"),
        F.countDistinct("s.pid").alias("players"))
    joined = tournaments.join(agg, tournaments["key"] == agg["tournament_key"], "left")
    return joined.select("key", "cleaned_name", "entrants", "online",
                         F.coalesce("sets", F.lit(0)).cast("bigint").alias("sets"),
                         F.coalesce("players", F.lit(0)).cast("bigint").alias("players"))


def home_country_win_rates(tournaments: DataFrame, sets: DataFrame, players: DataFrame) -> DataFrame:
    """Per host country: seats taken by players from that country and how many they won."""
    t = tournaments.where(F.col("country").isNotNull()).select(
        F.col("key").alias("t_key"), F.col("country").alias("host"))
    decided = sets.where(F.col("winner_id").isNotNull())
    seated = decided.select("tournament_key", "winner_id", F.explode(F.array("p1_id", "p2_id")).alias("pid"))
    p = players.where(F.col("country").isNotNull()).select(
        F.col("player_id").alias("home_pid"), F.col("country").alias("pcountry"))
    joined = (seated.join(t, seated["tournament_key"] == t["t_key"], "inner")
              .join(p, (seated["pid"] == p["home_pid"]) & (F.col("pcountry") == F.col("host")), "inner"))
    agg = joined.groupBy(F.col("host").alias("country")).agg(
        F.count(F.lit(1)).alias("home_seats"),
        F.count(F.when(F.col("winner_id") == F.col("pid"), 1)).alias("home_wins"))
    return agg.withColumn("home_win_rate", F.col("home_wins") / F.col("home_seats"))


# Reference SQL (DuckDB dialect); see ``cleaning.CLEANED_TABLES_CTE``.
PLAYER_WIN_RECORDS_SQL = CLEANED_TABLES_CTE + """
, seats AS (
  SELECT DISTINCT id, winner_id, pid AS player_id FROM (
    SELECT id, winner_id, p1_id AS pid FROM clean_sets UNION ALL
    SELECT id, winner_id, p2_id FROM clean_sets) WHERE pid IS NOT NULL
), agg AS (
  SELECT player_id, count(*) AS sets,
         count(*) FILTER (WHERE winner_id = player_id) AS wins,
         count(*) FILTER (WHERE winner_id IS NOT NULL AND winner_id <> player_id) AS losses
  FROM seats GROUP BY player_id
)
SELECT player_id, sets, wins, losses,
       CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS win_rate
FROM agg
"""

SECONDARY_CHARACTERS_SQL = CLEANED_TABLES_CTE + """
, also AS (
  SELECT DISTINCT m.player_id, m.character AS main, e.character AS other
  FROM mains m JOIN player_entries e ON e.player_id = m.player_id
  WHERE e.played > 0 AND e.character <> m.character
), pairs AS (
  SELECT main, other, count(*) AS players FROM also GROUP BY main, other
), usual AS (
  SELECT other, count(*) / (SELECT count(*) FROM mains m WHERE m.character <> also.other) AS usual_share
  FROM also GROUP BY other
)
SELECT p.main, p.other, p.players, p.players / m.n AS share, u.usual_share, p.players / m.n / u.usual_share AS lift
FROM pairs p JOIN (SELECT character, count(*) AS n FROM mains GROUP BY character) m ON m.character = p.main
JOIN usual u ON u.other = p.other
"""

HEAD_TO_HEAD_RECORDS_SQL = CLEANED_TABLES_CTE + """
SELECT least(p1_id, p2_id) AS player_a, greatest(p1_id, p2_id) AS player_b, count(*) AS sets,
       count(*) FILTER (WHERE winner_id = least(p1_id, p2_id)) AS a_wins,
       count(*) FILTER (WHERE winner_id = greatest(p1_id, p2_id)) AS b_wins
FROM clean_sets
WHERE p1_id IS NOT NULL AND p2_id IS NOT NULL AND p1_id <> p2_id
GROUP BY 1, 2
"""

CHARACTER_MATCHUP_TABLE_SQL = CLEANED_TABLES_CTE + """
SELECT a.character AS c1, b.character AS c2, count(*) AS sets,
       count(*) FILTER (WHERE s.winner_id = s.p1_id) AS p1_wins,
       count(*) FILTER (WHERE s.winner_id = s.p1_id) / count(*) AS p1_win_rate
FROM clean_sets s
JOIN profiles a ON a.player_id = s.p1_id
JOIN profiles b ON b.player_id = s.p2_id
WHERE s.winner_id IS NOT NULL
GROUP BY 1, 2
"""

CHARACTER_POPULARITY_SQL = CLEANED_TABLES_CTE + """
, per_char AS (
  SELECT character, count(DISTINCT player_id) FILTER (WHERE played > 0) AS players,
         CAST(sum(played) AS BIGINT) AS total_played
  FROM player_entries GROUP BY character
), main_counts AS (
  SELECT character, count(*) AS mains FROM mains GROUP BY character
)
SELECT c.character, coalesce(m.mains, 0) AS mains, c.players, c.total_played
FROM per_char c LEFT JOIN main_counts m ON m.character = c.character
"""

TOURNAMENT_SUMMARY_SQL = CLEANED_TABLES_CTE + """
, set_counts AS (
  SELECT tournament_key, count(*) AS sets FROM clean_sets GROUP BY 1
), player_counts AS (
  SELECT tournament_key, count(DISTINCT pid) AS players FROM (
    SELECT tournament_key, p1_id AS pid FROM clean_sets UNION ALL
    SELECT tournament_key, p2_id FROM clean_sets) GROUP BY 1
)
SELECT t.key, t.cleaned_name, t.entrants, t.online, coalesce(s.sets, 0) AS sets,
       coalesce(p.players, 0) AS players
FROM clean_tournaments t
LEFT JOIN set_counts s ON s.tournament_key = t.key
LEFT JOIN player_counts p ON p.tournament_key = t.key
"""

HOME_COUNTRY_WIN_RATES_SQL = CLEANED_TABLES_CTE + """
, seats AS (
  SELECT tournament_key, winner_id, p1_id AS pid FROM clean_sets WHERE winner_id IS NOT NULL
  UNION ALL
  SELECT tournament_key, winner_id, p2_id FROM clean_sets WHERE winner_id IS NOT NULL
)
SELECT t.country, count(*) AS home_seats, count(*) FILTER (WHERE s.winner_id = s.pid) AS home_wins,
       count(*) FILTER (WHERE s.winner_id = s.pid) / count(*) AS home_win_rate
FROM seats s
JOIN clean_tournaments t ON t.key = s.tournament_key
JOIN clean_players p ON p.player_id = s.pid
WHERE t.country IS NOT NULL AND p.country = t.country
GROUP BY t.country
"""
