"""Champions: who won each tournament, read from its deciding grand final.

A bracket can hold several sets named like a final, such as a reset after the first one. The one
that was reported first as the last of them decides; a later correction of an earlier final changes
neither that choice nor the champion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.operators import cleaning
from bracketlab.operators.cleaning import CLEANED_TABLES_CTE

FINAL_NAMES = ("Grand Final", "GF", "Grand Final Reset", "GF2")


def tournament_champions(raw_sets: DataFrame, raw_tournaments: DataFrame, raw_players: DataFrame,
                         final_names: Sequence[str] = FINAL_NAMES) -> DataFrame:
    """One row per tournament with a final: its deciding set, champion and runner-up.

    A set is a final if its latest version lists one of ``final_names`` as a round. Champion and
    runner-up are NULL unless exactly one of two different seats won the set.
    """
    named = F.lit(False)
    for name in final_names:
        named |= F.col("location_names").contains(f'"{name}"')
    finals = cleaning.latest_set_rows(raw_sets).where(named).select("row_no", "tournament_key", "p1_id", "p2_id", "winner_id")
    # Both sides are grouped by the set id, so this join needs no shuffle of its own.
    reported = raw_sets.groupBy("row_no").agg(F.min("reported_at").alias("first_report"))
    deciding = finals.join(reported, "row_no").groupBy(F.col("tournament_key").alias("key")).agg(
        F.max(F.struct("first_report", "row_no", "p1_id", "p2_id", "winner_id")).alias("final"))

    decided = F.expr("final.p1_id != final.p2_id AND final.winner_id IN (final.p1_id, final.p2_id)")
    loser = F.when(F.col("final.winner_id") == F.col("final.p1_id"), F.col("final.p2_id")).otherwise(F.col("final.p1_id"))
    tags = cleaning.clean_players(raw_players).select(F.col("player_id").alias("champion_id"), F.col("tag").alias("champion_tag"))
    return (cleaning.clean_tournaments(raw_tournaments).select("key", "cleaned_name").join(deciding, "key")
            .select("key", "cleaned_name", F.col("final.row_no").alias("set_id"),
                    F.when(decided, F.col("final.winner_id")).alias("champion_id"),
                    F.when(decided, loser).alias("runner_up_id"))
            .join(tags, "champion_id", "left")
            .select("key", "cleaned_name", "set_id", "champion_id", "champion_tag", "runner_up_id"))


TOURNAMENT_CHAMPIONS_SQL = CLEANED_TABLES_CTE + """,
finals AS (
  SELECT l.row_no, l.tournament_key, l.winner_id, l.p1_id, l.p2_id,
         l.p1_id <> l.p2_id AND (l.winner_id = l.p1_id OR l.winner_id = l.p2_id) AS decided
  FROM set_latest l JOIN (SELECT row_no, min(reported_at) AS first_report FROM set_rows GROUP BY row_no) r
    ON r.row_no = l.row_no
  WHERE regexp_matches(l.location_names, '"(Grand Final|GF|Grand Final Reset|GF2)"')
  QUALIFY row_number() OVER (PARTITION BY l.tournament_key ORDER BY r.first_report DESC, l.row_no DESC) = 1
)
SELECT t.key, t.cleaned_name, f.row_no AS set_id, CASE WHEN f.decided THEN f.winner_id END AS champion_id,
       CASE WHEN f.decided THEN p.tag END AS champion_tag,
       CASE WHEN f.decided THEN CASE WHEN f.winner_id = f.p1_id THEN f.p2_id ELSE f.p1_id END END AS runner_up_id
FROM clean_tournaments t JOIN finals f ON f.tournament_key = t.key LEFT JOIN clean_players p ON p.player_id = f.winner_id
"""
