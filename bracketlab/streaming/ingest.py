"""Incremental ingest of result and player files with Structured Streaming.

New files are read with an explicit schema by a file stream. Each micro-batch is
reduced to one row per key (the latest version inside the batch) and merged into
a keyed table by the same rule: per key keep the greatest ``struct(order, values)``
(or the least, for first-seen times). The merge is a max/min over the union of the
stored rows and the batch, so it is idempotent: replaying a micro-batch after a
failure, or receiving an older version late, never changes the result. The merged
table replaces the stored one through :class:`TableStore` (staged, validated,
swapped), and the stream's offsets live in a checkpoint folder below
``spark.checkpoint.dir``, so a restart resumes where the last committed batch ended.

The keyed tables are partitioned by a bucket of the key, and a micro-batch
rewrites only the buckets it touches: the stored rows of those buckets (read with
partition pruning) are merged with the batch and written back with a dynamic
partition overwrite. Set ids grow over time, so sets are bucketed by id range and a
batch of new results and recent corrections touches few buckets; players are
bucketed by a hash of their id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketlab.functions import parsing as P
from bracketlab.operators.cleaning import CLEANED_TABLES_CTE, parse_set_columns
from bracketlab.session import checkpoint_root
from bracketlab.sources.raw import PLAYER_ROWS_SCHEMA, SET_ROWS_SCHEMA
from bracketlab.sources.tables import TableStore

SET_COLUMNS = ["id", "tournament_key", "p1_id", "p2_id", "p1_score", "p2_score", "location_names",
               "best_of", "winner_id"]
PLAYER_COLUMNS = ["id", "player_id", "tag", "country"]


def merge_by_key(rows: DataFrame, key: str, order: list, values: list, keep: str = "max") -> DataFrame:
    """One row per key: the greatest (or least) ``struct(order..., values...)``."""
    pick = F.max if keep == "max" else F.min
    packed = rows.select(key, F.struct(*order, *values).alias("v"))
    return packed.groupBy(key).agg(pick("v").alias("v")).select(key, "v.*")


# Width of the id ranges that bucket the set tables, and the hash buckets of players.
SET_ID_RANGE = 1_000_000
PLAYER_BUCKETS = 64


def set_bucket(key: str = "id", width: int = SET_ID_RANGE) -> F.Column:
    return F.floor(F.col(key) / F.lit(width)).cast("long")


def player_bucket(key: str = "player_id", buckets: int = PLAYER_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("long")


def _merge_into(store: TableStore, table: str, batch: DataFrame, key: str, order: list, values: list,
                bucket: F.Column, keep: str = "max") -> list | None:
    """Merge a batch into a keyed table, rewriting only the buckets the batch touches.

    Returns the touched buckets, or None when the table was created whole.
    """
    cols = [key, *order, *values]
    rows = batch.select(*cols)
    if not store.exists(table):
        merged = merge_by_key(rows, key, order, values, keep).withColumn("bucket", bucket)
        store.replace(merged, table, [key], note="stream", partition_by=["bucket"])
        return None
    # The touched buckets are at most the table's bucket count; listing them lets the
    # read of the stored rows prune every other partition.
    touched = [r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()]
    if touched:
        stored = store.read(table).where(F.col("bucket").isin(touched)).select(*cols)
        merged = merge_by_key(rows.unionByName(stored), key, order, values, keep).withColumn("bucket", bucket)
        store.replace_partitions(merged, table, "bucket", [key])
    return touched


def stream_checkpoint(spark: SparkSession, store: TableStore, name: str) -> str:
    """Checkpoint folder of one stream, stable across restarts of the same job."""
    return f"{checkpoint_root(spark)}/streams/{store.database}/{name}"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def file_stream(spark: SparkSession, source: str, schema, name_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in the folder ``source``, read with an explicit schema.

    With ``name_glob``, only what matches it there is read: files, and the files in matching
    folders, since a table is one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source}/{name_glob}" if name_glob else source)


SETS_STATE = "sets_latest"
FIRST_SEEN_STATE = "sets_first_reported"


def ingest_sets(spark: SparkSession, source: str, store: TableStore, max_files_per_trigger: int | None = None,
                available_now: bool = True, name_glob: str | None = None,
                id_range: int = SET_ID_RANGE):
    """Upsert set result files into ``sets_latest`` (one row per id, latest report).

    When each set was first reported is kept beside it. Counts are taken from these
    tables when they are read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            typed = parse_set_columns(batch, "reported_at")
            _merge_into(store, SETS_STATE, typed, "id", ["reported_at"], SET_COLUMNS[1:],
                        set_bucket(width=id_range))
            first = batch.select(F.col("row_no").alias("id"), F.col("reported_at").alias("first_reported_at"))
            _merge_into(store, FIRST_SEEN_STATE, first, "id", ["first_reported_at"], [],
                        set_bucket(width=id_range), keep="min")
        finally:
            batch.unpersist()

    return _run(file_stream(spark, source, SET_ROWS_SCHEMA, name_glob, max_files_per_trigger), handle,
                stream_checkpoint(spark, store, SETS_STATE), available_now)


def win_counts(store: TableStore) -> DataFrame:
    """Current wins per winner, counted from the keyed state, so they are right whatever
    calls have filled it."""
    return (store.read(SETS_STATE).where(F.col("winner_id").isNotNull())
            .groupBy("winner_id").agg(F.count("*").alias("wins")))


def daily_first_reports(store: TableStore) -> DataFrame:
    """Sets first reported on each UTC day."""
    return store.read(FIRST_SEEN_STATE).groupBy(P.utc_day("first_reported_at").alias("day")).agg(
        F.count("*").alias("sets"))


def ingest_players(spark: SparkSession, source: str, store: TableStore, table: str = "players_latest",
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   name_glob: str | None = None):
    """Upsert player export files into a keyed players table (largest row number wins)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(F.col("row_no").alias("id"), "player_id", "tag",
                             P.null_if_missing(F.col("country")).alias("country"))
        _merge_into(store, table, typed, "player_id", ["id"], ["tag", "country"], player_bucket())

    return _run(file_stream(spark, source, PLAYER_ROWS_SCHEMA, name_glob, max_files_per_trigger), handle,
                stream_checkpoint(spark, store, table), available_now)


# Reference SQL (DuckDB dialect) for what the ingested tables hold once all input
# is processed; see ``cleaning.CLEANED_TABLES_CTE``.
INCREMENTAL_SETS_INGEST_SQL = CLEANED_TABLES_CTE + "SELECT * FROM clean_sets"

INCREMENTAL_PLAYERS_UPSERT_SQL = CLEANED_TABLES_CTE + "SELECT id, player_id, tag, country FROM clean_players"

STREAMING_WIN_COUNTS_SQL = CLEANED_TABLES_CTE + """
SELECT winner_id, wins FROM count_wins WHERE winner_id IS NOT NULL AND wins > 0
"""

DAILY_REPORTED_SETS_SQL = """
SELECT CAST(timezone('UTC', first_reported_at) AS DATE) AS day, count(*) AS sets
FROM (SELECT row_no, min(reported_at) AS first_reported_at FROM set_rows GROUP BY row_no)
GROUP BY 1
"""
