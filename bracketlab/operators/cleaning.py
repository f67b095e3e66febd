"""Cleaning: raw exports into the typed, keyed tables players, character_played,
sets and tournament, plus the long form of the characters map and key checks.

The latest row per key is the first of a window over that key. Spark applies the
"first row only" limit within each task before the shuffle, so a key held by many
rows sends one row a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bracketlab.functions import parsing as P

# Declared keys of the raw exports and of the cleaned tables.
RAW_KEYS = {"player_rows": "player_id", "set_rows": "row_no", "tournament_rows": "key"}
TABLE_KEYS = {"players": ["player_id"], "character_played": ["player_id"], "sets": ["id"],
              "tournament": ["key"]}


def _first_per_key(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """The first row of every key. Each task drops all but its own first row of a key before
    the shuffle, so a key with very many versions does not meet in one task."""
    turn = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("turn", turn).where("turn = 1").drop("turn")


def latest_player_rows(raw_players: DataFrame) -> DataFrame:
    """One raw row per player_id: the one with the largest row_no.

    Rows equal in row_no are identical, so the pick is deterministic.
    """
    return _first_per_key(raw_players, "player_id", F.col("row_no").desc())


def clean_players(raw_players: DataFrame) -> DataFrame:
    """``players``: id (row number), player_id, tag as given, repaired country."""
    return latest_player_rows(raw_players).select(
        F.col("row_no").alias("id"), "player_id", "tag",
        P.null_if_missing(F.col("country")).alias("country"))


def _with_main(latest: DataFrame, strategy: str) -> DataFrame:
    entries = P.character_entries(F.col("characters"))
    if strategy == "max":
        main = P.main_by_max(entries)
    elif strategy == "last_positive":
        main = P.main_by_last_positive(entries)
    else:
        raise ValueError(f"unknown main strategy {strategy!r}; use 'max' or 'last_positive'")
    return latest.withColumn("main", main).where(F.col("main").isNotNull())


def main_characters(raw_players: DataFrame, strategy: str = "max") -> DataFrame:
    """``character_played``: each player's main character and its play count.

    ``strategy="max"`` keeps the largest positive count (ties to the smallest name);
    ``"last_positive"`` keeps the last listed entry with a positive count.
    Players without a well-formed cell or a positive count get no row.
    """
    return _with_main(latest_player_rows(raw_players), strategy).select(
        "player_id", F.col("main.character").alias("character"),
        F.col("main.played").alias("played"))


def main_strategy_differences(raw_players: DataFrame) -> DataFrame:
    """Players whose main by largest count differs from the last positive entry.

    Both picks come from the same parsed row, so no join is needed.
    """
    latest = latest_player_rows(raw_players)
    entries = P.character_entries(F.col("characters"))
    both = latest.select("player_id", P.main_by_max(entries).alias("mx"),
                         P.main_by_last_positive(entries).alias("last"))
    return (both.where(F.col("mx").isNotNull() & (F.col("mx.character") != F.col("last.character")))
            .select("player_id", F.col("mx.character").alias("max_character"),
                    F.col("mx.played").alias("max_played"),
                    F.col("last.character").alias("last_character"),
                    F.col("last.played").alias("last_played")))


def explode_character_counts(raw_players: DataFrame) -> DataFrame:
    """Long form of each kept player's characters map, one row per listed entry.

    Zero counts and repeated names stay; malformed, NULL, ``""`` and ``{}`` cells
    give no rows. A generator over the parsed array: linear, no shuffle beyond the
    per-player deduplication.
    """
    latest = latest_player_rows(raw_players)
    return (latest.select("player_id", F.inline(P.character_entries(F.col("characters"))))
            .select("player_id", F.col("position").cast("int"), "character", "played"))


def player_profiles(raw_players: DataFrame, with_tag: bool = False) -> DataFrame:
    """Players who have a main: player_id, [tag,] country, character, played.

    Equal to joining ``players`` and ``character_played`` on player_id; both sides
    come from the same kept row, so it is computed as one projection.
    """
    cols = ["player_id"] + (["tag"] if with_tag else []) + [
        P.null_if_missing(F.col("country")).alias("country"),
        F.col("main.character").alias("character"), F.col("main.played").alias("played")]
    return _with_main(latest_player_rows(raw_players), "max").select(*cols)


def latest_set_rows(raw_sets: DataFrame) -> DataFrame:
    """One raw row per set id (row_no): the latest reported version. Exports without
    report times keep the version with the largest winner id."""
    return latest_sets(raw_sets, "row_no")


def latest_sets(sets: DataFrame, key: str) -> DataFrame:
    """The version of every set that :func:`latest_set_rows` keeps, from raw or parsed rows."""
    return _first_per_key(sets, key, F.col("reported_at").desc_nulls_last(), F.col("winner_id").desc())


def parse_set_columns(df: DataFrame, *keep: str) -> DataFrame:
    """Typed set columns from raw text cells (shared by batch and streaming ingest),
    followed by the raw columns named in ``keep``."""
    return df.select(
        F.col("row_no").alias("id"), "tournament_key", "p1_id", "p2_id",
        P.truncated_int(F.col("p1_score")).alias("p1_score"),
        P.truncated_int(F.col("p2_score")).alias("p2_score"),
        P.first_quoted(F.col("location_names")).alias("location_names"),
        P.float_or_null(F.col("best_of")).alias("best_of"),
        "winner_id", *keep)


def clean_sets(raw_sets: DataFrame) -> DataFrame:
    """``sets``: one row per set id, latest version, with parsed scores, first round
    name and format.

    Cells are parsed before the versions of a set are brought together, since the typed
    columns are much smaller than the texts.
    """
    return latest_sets(parse_set_columns(raw_sets, "reported_at"), "id").drop("reported_at")


def clean_sets_among(raw_sets: DataFrame, few: DataFrame) -> DataFrame:
    """Clean sets whose ``id`` is in ``few``, the ids of a preview or sample.

    Spark knows the size of a limited frame and sends a small one to the scan's tasks, so
    other sets are neither shuffled nor parsed.
    """
    chosen = few.select(F.col("id").alias("chosen"))
    return clean_sets(raw_sets.join(chosen, F.col("row_no").eqNullSafe(F.col("chosen")), "left_semi"))


def clean_sets_won_by(raw_sets: DataFrame, player_id: str) -> DataFrame:
    """Clean sets whose latest version was won by one player.

    The latest version of such a set is itself a row won by the player, so only set
    ids with some row won by the player are deduplicated: the first scan carries
    the winner predicate down to the files, and the shuffle holds just those ids.
    """
    from bracketlab.plans.joins import semi_join_keys
    ids = raw_sets.where(F.col("winner_id") == F.lit(player_id)).select("row_no").distinct()
    candidates = semi_join_keys(raw_sets, ids, "row_no")
    return clean_sets(candidates).where(F.col("winner_id") == F.lit(player_id))


def clean_tournaments(raw_tournaments: DataFrame, recode: dict | bool | None = None) -> DataFrame:
    """``tournament``: one row per key with name, repaired country, entrants, online.

    Identical repeats collapse. A key whose rows still differ makes the job fail
    (``raise_error`` inside the aggregate, so the check runs on the executors).
    ``recode=True`` (or a mapping) turns country codes into names.
    """
    row = F.struct("cleaned_name", "country", "entrants", "online", "starts_at")
    grouped = raw_tournaments.groupBy("key").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    # The check guards the key itself, so it also runs where no other column is used.
    checked = grouped.select(
        F.when(~F.col("lo").eqNullSafe(F.col("hi")),
               F.raise_error(F.concat(F.lit("tournament key has conflicting rows: "), F.col("key"))))
        .otherwise(F.col("key")).alias("key"), F.col("lo").alias("t"))
    country = P.null_if_missing(F.col("t.country"))
    if recode:
        country = P.recode_country(country, None if recode is True else recode)
    return checked.select(
        "key", F.col("t.cleaned_name").alias("cleaned_name"), country.alias("country"),
        P.truncated_int(F.col("t.entrants")).alias("entrants"),
        P.truncated_int(F.col("t.online")).alias("online"))


def key_violations(raw_players: DataFrame, raw_sets: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """Declared raw keys that are NULL or carried by two or more distinct rows."""
    parts = []
    for name, df in (("player_rows", raw_players), ("set_rows", raw_sets),
                     ("tournament_rows", raw_tournaments)):
        key = RAW_KEYS[name]
        counted = df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(counted.where(F.col(key).isNull() | (F.col("distinct_rows") > 1)).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
            "distinct_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cleaned_tables(raw_players: DataFrame, raw_sets: DataFrame, raw_tournaments: DataFrame) -> dict:
    """The four cleaned tables by their stored names, in write order."""
    return {
        "players": clean_players(raw_players),
        "character_played": main_characters(raw_players),
        "sets": clean_sets(raw_sets),
        "tournament": clean_tournaments(raw_tournaments),
    }


def table_schemas(spark: SparkSession, raw_players: DataFrame, raw_sets: DataFrame,
                  raw_tournaments: DataFrame) -> DataFrame:
    """Column names and SQL types of the four cleaned tables, in column order."""
    rows = []
    for table, df in cleaned_tables(raw_players, raw_sets, raw_tournaments).items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((table, pos, field.name, field.dataType.simpleString()))
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB dialect) stating what the cleaning queries return, over
# views named player_rows, set_rows and tournament_rows. Tests run it against the
# same files and compare. The common table expressions are shared by the other
# operator modules' reference SQL.
CLEANED_TABLES_CTE = r"""
WITH
player_latest AS (
  SELECT player_id, row_no, tag, country, characters FROM player_rows
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY row_no DESC) = 1
),
clean_players AS (
  SELECT row_no AS id, player_id, tag,
         CASE WHEN country IS NULL OR country = '' OR country = 'NaN' THEN NULL ELSE country END AS country
  FROM player_latest
),
player_cells AS (
  SELECT player_id,
         regexp_extract_all(characters, '"([^"]*)"\s*:\s*([0-9]+)', 1) AS names,
         regexp_extract_all(characters, '"([^"]*)"\s*:\s*([0-9]+)', 2) AS counts
  FROM player_latest
  WHERE regexp_matches(characters,
        '^\s*\{\s*(?:"[^"]*"\s*:\s*[0-9]+\s*(?:,\s*"[^"]*"\s*:\s*[0-9]+\s*)*)?\}\s*\z')
),
player_entries AS (
  SELECT player_id,
         CAST(unnest(generate_series(1, len(names))) AS INTEGER) AS position,
         regexp_replace(replace(unnest(names), 'ultimate/', ''), '^\s+|\s+$', '', 'g') AS character,
         TRY_CAST(unnest(counts) AS INTEGER) AS played
  FROM player_cells
),
mains AS (
  SELECT player_id, character, played FROM player_entries WHERE played > 0
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY played DESC, character) = 1
),
mains_last AS (
  SELECT player_id, character, played FROM player_entries WHERE played > 0
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY position DESC) = 1
),
profiles AS (
  SELECT p.player_id, p.tag, p.country, m.character, m.played
  FROM clean_players p JOIN mains m ON m.player_id = p.player_id
),
set_latest AS (
  SELECT * FROM set_rows
  QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY reported_at DESC) = 1
),
clean_sets AS (
  SELECT row_no AS id, tournament_key, p1_id, p2_id,
         TRY_CAST(trunc(TRY_CAST(p1_score AS DOUBLE)) AS INTEGER) AS p1_score,
         TRY_CAST(trunc(TRY_CAST(p2_score AS DOUBLE)) AS INTEGER) AS p2_score,
         CASE WHEN regexp_matches(location_names, '^[^"]*"[^"]*"')
              THEN regexp_extract(location_names, '^[^"]*"([^"]*)"', 1) END AS location_names,
         CASE WHEN isnan(best_of) THEN NULL ELSE CAST(best_of AS FLOAT) END AS best_of,
         winner_id
  FROM set_latest
),
clean_tournaments AS (
  SELECT DISTINCT key, cleaned_name,
         CASE WHEN country IS NULL OR country = '' OR country = 'NaN' THEN NULL ELSE country END AS country,
         TRY_CAST(trunc(TRY_CAST(entrants AS DOUBLE)) AS INTEGER) AS entrants,
         TRY_CAST(trunc(TRY_CAST(online AS DOUBLE)) AS INTEGER) AS online
  FROM tournament_rows
),
count_wins AS (
  SELECT winner_id, count(winner_id) AS wins FROM clean_sets GROUP BY winner_id
),
tournament_sets AS (
  SELECT t.cleaned_name, t.country, t.entrants, t.online, s.tournament_key, s.p1_id, s.p2_id,
         s.p1_score, s.p2_score, s.location_names, s.best_of, s.winner_id
  FROM clean_sets s JOIN clean_tournaments t ON t.key = s.tournament_key
)
"""

CLEAN_PLAYERS_SQL = CLEANED_TABLES_CTE + "SELECT id, player_id, tag, country FROM clean_players"

MAIN_CHARACTERS_SQL = CLEANED_TABLES_CTE + "SELECT player_id, character, played FROM mains"

MAIN_CHARACTERS_LAST_POSITIVE_SQL = CLEANED_TABLES_CTE + "SELECT player_id, character, played FROM mains_last"

MAIN_STRATEGY_DIFFERENCES_SQL = CLEANED_TABLES_CTE + """
SELECT m.player_id, m.character AS max_character, m.played AS max_played,
       l.character AS last_character, l.played AS last_played
FROM mains m JOIN mains_last l ON l.player_id = m.player_id
WHERE m.character <> l.character
"""

EXPLODE_CHARACTER_COUNTS_SQL = CLEANED_TABLES_CTE + """
SELECT player_id, position, character, played FROM player_entries
"""

CLEAN_SETS_SQL = CLEANED_TABLES_CTE + "SELECT * FROM clean_sets"

CLEAN_TOURNAMENTS_SQL = CLEANED_TABLES_CTE + "SELECT * FROM clean_tournaments"

CLEAN_TOURNAMENTS_RECODED_SQL = CLEANED_TABLES_CTE + """
SELECT key, cleaned_name,
       CASE country WHEN 'JP' THEN 'Japan' WHEN 'FR' THEN 'France' WHEN 'US' THEN 'United States'
                    WHEN 'CA' THEN 'Canada' WHEN 'MX' THEN 'Mexico' WHEN 'GB' THEN 'United Kingdom'
                    ELSE country END AS country,
       entrants, online
FROM clean_tournaments
"""

KEY_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM player_rows),
     s AS (SELECT DISTINCT * FROM set_rows),
     t AS (SELECT DISTINCT * FROM tournament_rows)
SELECT 'player_rows' AS table_name, player_id AS key_value, count(*) AS distinct_rows
FROM p GROUP BY player_id HAVING player_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'set_rows', CAST(row_no AS VARCHAR), count(*) FROM s GROUP BY row_no
HAVING row_no IS NULL OR count(*) > 1
UNION ALL
SELECT 'tournament_rows', key, count(*) FROM t GROUP BY key HAVING key IS NULL OR count(*) > 1
"""

TABLE_SCHEMAS_SQL = """
SELECT * FROM (VALUES
  ('players', 1, 'id', 'bigint'), ('players', 2, 'player_id', 'string'),
  ('players', 3, 'tag', 'string'), ('players', 4, 'country', 'string'),
  ('character_played', 1, 'player_id', 'string'), ('character_played', 2, 'character', 'string'),
  ('character_played', 3, 'played', 'int'),
  ('sets', 1, 'id', 'bigint'), ('sets', 2, 'tournament_key', 'string'), ('sets', 3, 'p1_id', 'string'),
  ('sets', 4, 'p2_id', 'string'), ('sets', 5, 'p1_score', 'int'), ('sets', 6, 'p2_score', 'int'),
  ('sets', 7, 'location_names', 'string'), ('sets', 8, 'best_of', 'float'), ('sets', 9, 'winner_id', 'string'),
  ('tournament', 1, 'key', 'string'), ('tournament', 2, 'cleaned_name', 'string'),
  ('tournament', 3, 'country', 'string'), ('tournament', 4, 'entrants', 'int'), ('tournament', 5, 'online', 'int')
) AS t(table_name, position, column_name, data_type)
"""
