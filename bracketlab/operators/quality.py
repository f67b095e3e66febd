"""Data-quality reports over the raw exports and the cleaned sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.functions import parsing as P
from bracketlab.operators.cleaning import CLEANED_TABLES_CTE

QUALITY_CHECKS = [
    "player_repeated_rows", "player_country_nan", "player_characters_missing",
    "player_characters_malformed", "set_repeated_rows", "tournament_repeated_rows",
    "set_versions_replaced", "set_unknown_tournament", "set_null_winner",
    "set_winner_not_seated", "set_bad_score", "set_no_location", "set_no_best_of",
]


def _repeated_rows(df: DataFrame) -> DataFrame:
    """One row: ``n``, the rows beyond the first of each group of identical rows, and
    ``groups``, the number of distinct rows (one shuffle, partially aggregated)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("n"),
                      F.count(F.lit(1)).alias("groups"))


def _unpivot(one_row: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (check, n) rows."""
    return one_row.unpivot([], checks, "check", "n")


def data_quality_report(raw_players: DataFrame, raw_sets: DataFrame, raw_tournaments: DataFrame,
                        sets: DataFrame, tournaments: DataFrame) -> DataFrame:
    """One row per dirty-value check with its count; every check is always present."""
    state = P.characters_state(F.col("characters"))
    players = raw_players.agg(
        F.count(F.when(F.col("country") == P.MISSING_TEXT, 1)).alias("player_country_nan"),
        F.count(F.when(state == "missing", 1)).alias("player_characters_missing"),
        F.count(F.when(state == "malformed", 1)).alias("player_characters_malformed"))
    set_copies = _repeated_rows(raw_sets)
    keys = tournaments.select(F.col("key").alias("t_key"))
    flagged = sets.join(keys, sets["tournament_key"] == keys["t_key"], "left")
    set_counts = flagged.agg(
        F.count(F.lit(1)).alias("clean_sets"),
        F.count(F.when(F.col("t_key").isNull(), 1)).alias("set_unknown_tournament"),
        F.count(F.when(F.col("winner_id").isNull(), 1)).alias("set_null_winner"),
        F.count(F.when(F.col("winner_id").isNotNull() & (F.col("winner_id") != F.col("p1_id"))
                       & (F.col("winner_id") != F.col("p2_id")), 1)).alias("set_winner_not_seated"),
        F.count(F.when(F.col("p1_score").isNull() | F.col("p2_score").isNull(), 1)).alias("set_bad_score"),
        F.count(F.when(F.col("location_names").isNull(), 1)).alias("set_no_location"),
        F.count(F.when(F.col("best_of").isNull(), 1)).alias("set_no_best_of"))
    parts = [
        _unpivot(players, ["player_country_nan", "player_characters_missing",
                           "player_characters_malformed"]),
        _repeated_rows(raw_players).select(F.lit("player_repeated_rows").alias("check"), "n"),
        set_copies.select(F.lit("set_repeated_rows").alias("check"), "n"),
        _repeated_rows(raw_tournaments).select(F.lit("tournament_repeated_rows").alias("check"), "n"),
        set_copies.select(F.col("groups").alias("n"))
        .unionByName(set_counts.select((-F.col("clean_sets")).alias("n")))
        .agg(F.sum("n").alias("n")).select(F.lit("set_versions_replaced").alias("check"), "n"),
        _unpivot(set_counts.drop("clean_sets"), ["set_unknown_tournament", "set_null_winner",
                                                 "set_winner_not_seated", "set_bad_score",
                                                 "set_no_location", "set_no_best_of"]),
    ]
    return reduce(DataFrame.unionByName, [p.select("check", F.col("n").cast("bigint")) for p in parts])


def quarantine_bad_sets(sets: DataFrame, tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Cleaned sets unusable for matchups, with the first failing reason."""
    keys = tournaments.select(F.col("key").alias("t_key"))
    p1 = players.select(F.col("player_id").alias("known1"))
    p2 = players.select(F.col("player_id").alias("known2"))
    flagged = (sets.join(keys, sets["tournament_key"] == keys["t_key"], "left")
               .join(p1, sets["p1_id"] == p1["known1"], "left")
               .join(p2, sets["p2_id"] == p2["known2"], "left"))
    reason = (F.when(F.col("t_key").isNull(), "unknown_tournament")
              .when(F.col("winner_id").isNull(), "null_winner")
              .when((F.col("winner_id") != F.col("p1_id")) & (F.col("winner_id") != F.col("p2_id")),
                    "winner_not_seated")
              .when(F.col("known1").isNull() | F.col("known2").isNull(), "unknown_player"))
    return flagged.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def set_corrections(raw_sets: DataFrame) -> DataFrame:
    """Set ids reported more than once: versions, first and last report time, and
    whether the winner changed between the earliest and the latest version."""
    versions = raw_sets.select("row_no", "reported_at", "winner_id").distinct()
    agg = versions.groupBy("row_no").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("reported_at", "winner_id")).alias("first"),
        F.max(F.struct("reported_at", "winner_id")).alias("last"))
    return agg.where(F.col("versions") >= 2).select(
        F.col("row_no").alias("id"), "versions",
        F.col("first.reported_at").alias("first_reported_at"),
        F.col("last.reported_at").alias("last_reported_at"),
        (~F.col("first.winner_id").eqNullSafe(F.col("last.winner_id"))).alias("winner_changed"))


def late_set_reports(raw_sets: DataFrame, raw_tournaments: DataFrame, max_delay_hours: float = 168) -> DataFrame:
    """Set reports recorded more than ``max_delay_hours`` after their tournament started."""
    reports = raw_sets.select("row_no", "tournament_key", "reported_at").distinct()
    starts = raw_tournaments.select(F.col("key").alias("t_key"), "starts_at").distinct()
    joined = reports.join(starts, reports["tournament_key"] == starts["t_key"], "inner")
    delay = (F.unix_micros("reported_at") - F.unix_micros("starts_at")) / F.lit(3_600_000_000.0)
    return (joined.select(F.col("row_no").alias("id"), "tournament_key", "starts_at", "reported_at",
                          delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(float(max_delay_hours))))


# Reference SQL (DuckDB dialect); see ``cleaning.CLEANED_TABLES_CTE``.
DATA_QUALITY_REPORT_SQL = CLEANED_TABLES_CTE + r"""
, cells AS (
  SELECT country, characters,
         regexp_matches(characters,
           '^\s*\{\s*(?:"[^"]*"\s*:\s*[0-9]+\s*(?:,\s*"[^"]*"\s*:\s*[0-9]+\s*)*)?\}\s*\z') AS ok,
         len(regexp_extract_all(characters, '"([^"]*)"\s*:\s*([0-9]+)', 1)) AS entries
  FROM player_rows
), flags AS (
  SELECT country, (characters IS NULL OR characters = '""' OR (ok AND entries = 0)) AS missing, ok
  FROM cells
)
SELECT 'player_repeated_rows' AS "check",
       (SELECT count(*) FROM player_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_rows)) AS n
UNION ALL SELECT 'player_country_nan', count(*) FILTER (WHERE country = 'NaN') FROM flags
UNION ALL SELECT 'player_characters_missing', count(*) FILTER (WHERE missing) FROM flags
UNION ALL SELECT 'player_characters_malformed', count(*) FILTER (WHERE NOT missing AND NOT ok) FROM flags
UNION ALL SELECT 'set_repeated_rows',
       (SELECT count(*) FROM set_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM set_rows))
UNION ALL SELECT 'tournament_repeated_rows',
       (SELECT count(*) FROM tournament_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tournament_rows))
UNION ALL SELECT 'set_versions_replaced',
       (SELECT count(*) FROM (SELECT DISTINCT * FROM set_rows)) - (SELECT count(*) FROM clean_sets)
UNION ALL SELECT 'set_unknown_tournament', count(*) FROM clean_sets
       WHERE tournament_key NOT IN (SELECT key FROM clean_tournaments)
UNION ALL SELECT 'set_null_winner', count(*) FROM clean_sets WHERE winner_id IS NULL
UNION ALL SELECT 'set_winner_not_seated', count(*) FROM clean_sets
       WHERE winner_id IS NOT NULL AND winner_id <> p1_id AND winner_id <> p2_id
UNION ALL SELECT 'set_bad_score', count(*) FROM clean_sets WHERE p1_score IS NULL OR p2_score IS NULL
UNION ALL SELECT 'set_no_location', count(*) FROM clean_sets WHERE location_names IS NULL
UNION ALL SELECT 'set_no_best_of', count(*) FROM clean_sets WHERE best_of IS NULL
"""

QUARANTINE_BAD_SETS_SQL = CLEANED_TABLES_CTE + """
SELECT id, CASE
    WHEN tournament_key NOT IN (SELECT key FROM clean_tournaments) THEN 'unknown_tournament'
    WHEN winner_id IS NULL THEN 'null_winner'
    WHEN winner_id <> p1_id AND winner_id <> p2_id THEN 'winner_not_seated'
    WHEN p1_id NOT IN (SELECT player_id FROM clean_players)
      OR p2_id NOT IN (SELECT player_id FROM clean_players) THEN 'unknown_player'
  END AS reason
FROM clean_sets
WHERE tournament_key NOT IN (SELECT key FROM clean_tournaments) OR winner_id IS NULL
   OR (winner_id <> p1_id AND winner_id <> p2_id)
   OR p1_id NOT IN (SELECT player_id FROM clean_players)
   OR p2_id NOT IN (SELECT player_id FROM clean_players)
"""

SET_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM set_rows)
SELECT row_no AS id, count(*) AS versions, timezone('UTC', min(reported_at)) AS first_reported_at,
       timezone('UTC', max(reported_at)) AS last_reported_at,
       (list(winner_id ORDER BY reported_at)[1]
        IS DISTINCT FROM list(winner_id ORDER BY reported_at DESC)[1]) AS winner_changed
FROM v GROUP BY row_no HAVING count(*) >= 2
"""

LATE_SET_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT row_no, tournament_key, reported_at FROM set_rows),
     t AS (SELECT DISTINCT key, starts_at FROM tournament_rows)
SELECT r.row_no AS id, r.tournament_key, timezone('UTC', t.starts_at) AS starts_at,
       timezone('UTC', r.reported_at) AS reported_at,
       (epoch_us(r.reported_at) - epoch_us(t.starts_at)) / 3600000000.0 AS delay_hours
FROM r JOIN t ON t.key = r.tournament_key
WHERE (epoch_us(r.reported_at) - epoch_us(t.starts_at)) / 3600000000.0 > 168
"""
