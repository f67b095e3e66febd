"""Players who hold several ids: which ids belong to one person, and the sets under persons.

Two ids count as one person if their handle (the tag without team prefixes), country and main
character agree and they were never seen at the same tournament.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketlab.operators.cleaning import CLEANED_TABLES_CTE

TRAITS = ["handle", "country", "character"]


def handle(tag: Column) -> Column:
    """The part of a tag after its last ``|``, without outer white space and in lower case."""
    return F.lower(F.regexp_replace(F.substring_index(tag, "|", -1), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def persons(players: DataFrame, profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Each player id with its person, the smallest id of that person, and how many ids it has.

    ``profiles`` has player_id, tag, country and character. Ids without one of the traits, and
    groups of which two ids sat in sets of the same tournament, stay on their own.
    """
    traits = profiles.select("player_id", handle(F.col("tag")).alias("handle"), "country", "character").where(
        "handle != '' AND country IS NOT NULL AND character IS NOT NULL")
    groups = traits.groupBy(*TRAITS).agg(F.min("player_id").alias("person_id"), F.count("*").alias("accounts")).where("accounts > 1")
    members = traits.join(groups, TRAITS).select("player_id", "person_id", "accounts")
    seats = sets.select("tournament_key", F.explode(F.array("p1_id", "p2_id")).alias("player_id"))
    # The smallest and largest id tell whether there were two; no group is gathered.
    met = (seats.join(members, "player_id").groupBy("person_id", "tournament_key")
           .agg(F.min("player_id").alias("low"), F.max("player_id").alias("high")).where("low < high"))
    merged = members.join(met, "person_id", "left_anti")
    return players.select("player_id").join(merged, "player_id", "left").select(
        "player_id", F.coalesce("person_id", "player_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"))


def sets_of_persons(sets: DataFrame, people: DataFrame) -> DataFrame:
    """The sets with seats and winner under person ids; ids that are no player's stay as they are."""
    moved = people.where("player_id != person_id")
    columns = sets.columns
    for column in ("p1_id", "p2_id", "winner_id"):
        names = moved.select(F.col("player_id").alias(column), F.col("person_id").alias("person"))
        sets = sets.join(names, column, "left").withColumn(column, F.coalesce("person", column)).drop("person")
    return sets.select(*columns)


MERGE_DUPLICATE_PLAYERS_SQL = CLEANED_TABLES_CTE + r""",
traits AS (
  SELECT player_id, country, character,
         lower(regexp_replace(string_split(tag, '|')[-1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS handle
  FROM profiles WHERE country IS NOT NULL
),
members AS (
  SELECT player_id, min(player_id) OVER same AS person_id, count(*) OVER same AS accounts
  FROM traits WHERE handle <> '' WINDOW same AS (PARTITION BY handle, country, character)
),
seats AS (SELECT tournament_key, p1_id AS player_id FROM clean_sets UNION SELECT tournament_key, p2_id FROM clean_sets),
met AS (
  SELECT DISTINCT person_id FROM (
    SELECT person_id FROM seats JOIN members USING (player_id) GROUP BY person_id, tournament_key HAVING count(*) > 1)
)
SELECT p.player_id, coalesce(m.person_id, p.player_id) AS person_id, coalesce(m.accounts, 1) AS accounts
FROM clean_players p LEFT JOIN (SELECT * FROM members WHERE person_id NOT IN (SELECT person_id FROM met)) m
  ON m.player_id = p.player_id
"""
