"""Readers for the three raw exports: players, sets and tournaments.

Every reader applies an explicit schema (no inference) and selects columns by name,
so extra columns in the files are ignored and the scan reads only what is used.
Parquet is the default format; CSV exports are read as text with
RFC-4180 quoting (a doubled quote escapes a quote), then typed; empty cells are missing values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAYER_ROWS_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("characters", T.StringType()),
])

SET_ROWS_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("tournament_key", T.StringType()),
    T.StructField("p1_id", T.StringType()),
    T.StructField("p2_id", T.StringType()),
    T.StructField("p1_score", T.StringType()),
    T.StructField("p2_score", T.StringType()),
    T.StructField("location_names", T.StringType()),
    T.StructField("best_of", T.DoubleType()),
    T.StructField("winner_id", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

TOURNAMENT_ROWS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("cleaned_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("entrants", T.StringType()),
    T.StructField("online", T.StringType()),
    T.StructField("starts_at", T.TimestampType()),
])

RAW_SCHEMAS = {
    "player_rows": PLAYER_ROWS_SCHEMA,
    "set_rows": SET_ROWS_SCHEMA,
    "tournament_rows": TOURNAMENT_ROWS_SCHEMA,
}

# Column names of the CSV exports that differ from ours: the row number
# column is written '#'.
CSV_RENAMES = {"#": "row_no"}
# Columns that older exports lack; they are read as NULL.
OPTIONAL_COLUMNS = {"reported_at", "starts_at"}


#: A quote within a quoted cell is doubled, a backslash is an ordinary character, and lines end
#: with a line feed, so that a carriage return within a cell survives.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n"}


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read one raw table with its explicit schema, selecting its columns by name.

    CSV files are split over tasks unless ``multi_line`` says that cells hold line breaks.
    """
    schema = RAW_SCHEMAS[table]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        text = (spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).option("inferSchema", False)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        text = text.withColumnsRenamed({k: v for k, v in CSV_RENAMES.items() if k in text.columns})
        missing = OPTIONAL_COLUMNS - set(text.columns)
        df = text.select(*[(F.lit(None) if f.name in missing else F.nullif(F.col(f"`{f.name}`"), F.lit(""))).cast(f.dataType).alias(f.name)
                           for f in schema.fields])
    else:
        raise ValueError(f"unsupported raw format {fmt!r}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs as DataFrames."""

    players: DataFrame
    sets: DataFrame
    tournaments: DataFrame


def load_raw(spark: SparkSession, folder: str, fmt: str = "parquet", multi_line: bool = False) -> RawTables:
    """Read ``player_rows``, ``set_rows`` and ``tournament_rows`` from one folder; ``multi_line``
    says that cells of CSV files may hold line breaks."""
    ext = "parquet" if fmt == "parquet" else "csv"
    return RawTables(
        players=read_raw(spark, f"{folder}/player_rows.{ext}", "player_rows", fmt, multi_line),
        sets=read_raw(spark, f"{folder}/set_rows.{ext}", "set_rows", fmt, multi_line),
        tournaments=read_raw(spark, f"{folder}/tournament_rows.{ext}", "tournament_rows", fmt, multi_line),
    )


def raw_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a single raw table from a folder holding ``<table>.parquet``."""
    ext = "parquet" if fmt == "parquet" else "csv"
    return read_raw(spark, f"{folder}/{table}.{ext}", table, fmt)
