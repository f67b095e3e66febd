"""What was known about two players before a set: their records and earlier meetings.

A result counts from the moment it was reported until a corrected version replaces it.
Each version therefore adds to a player's totals when it is reported and takes the same
amount away when the next version comes. A total at some time is the sum of all earlier
changes. Every set asks for its totals in the same pass over a player's changes that sums
them, taken year by year, so that the history of a very busy player is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bracketlab.operators.cleaning import CLEANED_TABLES_CTE
from bracketlab.session import written


def set_histories(raw_sets: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """One row per set: ``id``, the start ``at`` of its latest version's tournament (NULL if
    unknown) and all reported ``versions`` in order, each ``until`` the next (NULL for the
    latest). Repeated rows count once."""
    report = F.struct("reported_at", "p1_id", "p2_id", "winner_id")
    sets = raw_sets.repartition("row_no").groupBy(F.col("row_no").alias("id")).agg(
        F.max_by("tournament_key", "reported_at").alias("tournament_key"), F.sort_array(F.collect_list(report)).alias("all"))
    sets = sets.withColumn("all", F.filter("all", lambda v, i: (i == 0) | (v["reported_at"] != F.get("all", i - 1)["reported_at"])))
    starts = raw_tournaments.groupBy(F.col("key").alias("tournament_key")).agg(F.min("starts_at").alias("at"))
    return sets.join(starts, "tournament_key", "left").select(
        "id", "at", F.transform("all", lambda v, i: v.withField("until", F.get("all", i + 1)["reported_at"])).alias("versions"))


def _changes(rows: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Each version's measures at its report, and their negatives at the next one."""
    moment = F.explode(F.array(F.struct(F.col("reported_at").alias("at"), F.lit(1).alias("sign")),
                               F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))).alias("moment")
    return rows.select(*keys, *[m.cast("int").alias(name) for name, m in measures.items()], moment).where(
        "moment.at IS NOT NULL").select(*keys, "moment.at", *[(F.col(m) * F.col("moment.sign")).alias(m) for m in measures])


def totals_before(moments: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sums of all changes of a key strictly before a question's time, less the question's own part.

    ``moments`` holds changes, whose ``id`` is NULL, and questions. The questions are returned.
    """
    change = F.col("id").isNull()
    # At the same time, questions come first.
    so_far = Window.partitionBy(*keys).orderBy("at", change).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.withColumns({
        m: F.coalesce(F.sum(F.when(change, F.col(m))).over(so_far), F.lit(0)) - F.when(change, 0).otherwise(F.col(m))
        for m in measures}).where("id IS NOT NULL")


def _yearly_totals_before(moments: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """:func:`totals_before` for keys that may hold a large share of all rows."""
    moments = moments.withColumn("year", F.year("at"))
    earlier = Window.partitionBy(key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = moments.groupBy(key, "year").agg(*[F.sum(F.when(F.col("id").isNull(), F.col(m))).alias(m) for m in measures])
    years = years.select(key, "year", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"{m}_years") for m in measures])
    return totals_before(moments, [key, "year"], measures).join(years, [key, "year"]).withColumns(
        {m: F.col(m) + F.col(f"{m}_years") for m in measures})


def prior_form_dataset(raw_sets: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """One row per decided set of a known tournament, with both players' sets and wins and
    their earlier meetings, as reported before the tournament started.

    ``win`` is the seat that won. The set itself never counts, even if an early version of
    it was reported before the start. Players without history have zeros.
    """
    histories = written(set_histories(raw_sets, raw_tournaments), "set-histories")
    versions = histories.select(F.inline("versions"))
    known = F.filter("versions", lambda v: v["reported_at"] < F.col("at"))
    sets = (histories.where("at IS NOT NULL")
            .select("id", "at", F.element_at("versions", -1).alias("last"), F.try_element_at(known, F.lit(-1)).alias("own"))
            .select("id", "at", "last.p1_id", "last.p2_id", "last.winner_id", "own")
            .where("p1_id != p2_id AND winner_id IN (p1_id, p2_id)"))

    def yes(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("int")

    def seated(player: Column) -> Column:
        return (F.col("own.p1_id") == player) | (F.col("own.p2_id") == player)

    player, low, high = F.col("player"), F.col("low"), F.col("high")
    seats = versions.select(F.explode(F.array_distinct(F.array("p1_id", "p2_id"))).alias("player"), "winner_id", "reported_at", "until")
    changes = _changes(seats, ["player"], {"sets": F.lit(1), "wins": yes(F.col("winner_id") == player)})
    asked = sets.select("id", "at", "own", F.posexplode(F.array("p1_id", "p2_id")).alias("seat", "player")).select(
        "player", "at", yes(seated(player)).alias("sets"), yes(seated(player) & (F.col("own.winner_id") == player)).alias("wins"),
        "id", "seat")
    records = _yearly_totals_before(asked.unionByName(changes, allowMissingColumns=True), "player", ["sets", "wins"])

    pair = {"low": F.least("p1_id", "p2_id"), "high": F.greatest("p1_id", "p2_id")}
    changes = _changes(versions.where("p1_id != p2_id").withColumns(pair), ["low", "high"], {
        "met": F.lit(1), "low_wins": yes(F.col("winner_id") == low), "high_wins": yes(F.col("winner_id") == high)})
    both = seated(low) & seated(high)
    asked = sets.withColumns(pair).select(
        "low", "high", "at", yes(both).alias("met"), yes(both & (F.col("own.winner_id") == low)).alias("low_wins"),
        yes(both & (F.col("own.winner_id") == high)).alias("high_wins"), "id",
        (F.col("p1_id") == low).alias("p1_low"), (F.col("winner_id") == F.col("p1_id")).alias("p1_won"))
    meetings = totals_before(asked.unionByName(changes, allowMissingColumns=True), ["low", "high"], ["met", "low_wins", "high_wins"])

    # Three short rows a set: one for each seat and one for the meetings.
    found = records.select("id", "seat", "sets", "wins").unionByName(meetings.select(
        "id", F.lit(2).alias("seat"), F.col("met").alias("sets"),
        F.when(F.col("p1_low"), F.col("low_wins")).otherwise(F.col("high_wins")).alias("wins"),
        "at", "p1_won"), allowMissingColumns=True)
    columns = [F.max(F.when(F.col("seat") == seat, F.col(m))).alias(name) for name, seat, m in (
        ("p1_sets", 0, "sets"), ("p1_wins", 0, "wins"), ("p2_sets", 1, "sets"), ("p2_wins", 1, "wins"),
        ("met", 2, "sets"), ("p1_met_wins", 2, "wins"))]
    return found.repartition("id").groupBy("id").agg(
        F.max("at").alias("starts_at"), *columns, F.when(F.max("p1_won"), "P1").otherwise("P2").alias("win"))


# Reference SQL (DuckDB dialect); see ``cleaning.CLEANED_TABLES_CTE``.
PRIOR_FORM_DATASET_SQL = CLEANED_TABLES_CTE + """
, versions AS (
  SELECT *, lead(reported_at) OVER (PARTITION BY row_no ORDER BY reported_at) AS until
  FROM (SELECT DISTINCT row_no, p1_id, p2_id, winner_id, reported_at FROM set_rows)
), decided AS (
  SELECT s.id, t.starts_at, s.p1_id, s.p2_id, s.winner_id
  FROM clean_sets s JOIN (SELECT DISTINCT key, starts_at FROM tournament_rows) t ON t.key = s.tournament_key
  WHERE s.p1_id <> s.p2_id AND s.winner_id IN (s.p1_id, s.p2_id)
), seats AS (
  SELECT p1_id AS player, * FROM versions UNION SELECT p2_id, * FROM versions
), known AS (
  SELECT d.id, d.p1_id AS p1, d.p2_id AS p2, v.row_no, v.p1_id, v.p2_id, v.winner_id
  FROM decided d JOIN seats v ON v.player = d.p1_id
  WHERE v.row_no <> d.id AND v.reported_at < d.starts_at AND (v.until IS NULL OR v.until >= d.starts_at)
  UNION
  SELECT d.id, d.p1_id, d.p2_id, v.row_no, v.p1_id, v.p2_id, v.winner_id
  FROM decided d JOIN seats v ON v.player = d.p2_id
  WHERE v.row_no <> d.id AND v.reported_at < d.starts_at AND (v.until IS NULL OR v.until >= d.starts_at)
), counted AS (
  SELECT id, count(*) FILTER (WHERE p1 IN (p1_id, p2_id)) AS p1_sets,
         count(*) FILTER (WHERE p1 IN (p1_id, p2_id) AND winner_id = p1) AS p1_wins,
         count(*) FILTER (WHERE p2 IN (p1_id, p2_id)) AS p2_sets,
         count(*) FILTER (WHERE p2 IN (p1_id, p2_id) AND winner_id = p2) AS p2_wins,
         count(*) FILTER (WHERE p1 IN (p1_id, p2_id) AND p2 IN (p1_id, p2_id)) AS met,
         count(*) FILTER (WHERE p1 IN (p1_id, p2_id) AND p2 IN (p1_id, p2_id) AND winner_id = p1) AS p1_met_wins
  FROM known GROUP BY id
)
SELECT d.id, timezone('UTC', d.starts_at) AS starts_at, coalesce(p1_sets, 0) AS p1_sets, coalesce(p1_wins, 0) AS p1_wins,
       coalesce(p2_sets, 0) AS p2_sets, coalesce(p2_wins, 0) AS p2_wins, coalesce(met, 0) AS met,
       coalesce(p1_met_wins, 0) AS p1_met_wins, CASE WHEN winner_id = p1_id THEN 'P1' ELSE 'P2' END AS win
FROM decided d LEFT JOIN counted c ON c.id = d.id
"""
