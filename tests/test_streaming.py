"""Streaming ingest: any file order, any batch size, stops and restarts."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from pyspark.sql import functions as F

from bracketlab.operators import cleaning, datasets
from bracketlab.plans import runs
from bracketlab.sources.raw import raw_table
from bracketlab.sources.tables import TableStore
from bracketlab.streaming import ingest
import compare
from rows import T0, raw_frames


def _split_files(spark, df, folder, parts):
    # Scatter the rows over several files whose names do not follow report order.
    shuffled = df.withColumn("__part", F.abs(F.xxhash64("row_no", "reported_at")) % parts)
    for p in reversed(range(parts)):
        shuffled.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part_{p:02d}")


def test_sets_ingest_with_restart(spark, data_dir, scratch):
    raw = raw_table(spark, f"{data_dir}/odd", "set_rows")
    source = f"{scratch}/incoming"
    _split_files(spark, raw, source, 6)
    store = TableStore(spark, f"s_{uuid.uuid4().hex[:8]}")
    # First run sees only part of the files, one file per batch.
    # Narrow id ranges spread the keyed tables over many bucket partitions.
    ingest.ingest_sets(spark, f"{source}/part_0[0-2]", store, max_files_per_trigger=1, id_range=2_000)
    partial = store.read(ingest.SETS_STATE).count()
    assert partial > 0
    # A restart with all files processes only what is new.
    ingest.ingest_sets(spark, f"{source}/part_*", store, max_files_per_trigger=2,
                       id_range=2_000)
    assert len(spark.sql(f"SHOW PARTITIONS {store.qualified(ingest.SETS_STATE)}").collect()) > 5
    got = store.read(ingest.SETS_STATE).select(*ingest.SET_COLUMNS).collect()
    want = cleaning.clean_sets(raw).collect()
    compare.assert_same_rows(got, [tuple(r) for r in want])
    wins = {r["winner_id"]: r["wins"] for r in ingest.win_counts(store).collect()}
    want_wins = {r["winner_id"]: r["wins"] for r in datasets.count_wins(cleaning.clean_sets(raw)).collect()
                 if r["winner_id"] is not None}
    assert wins == want_wins


def test_older_version_never_replaces(spark, scratch):
    from bracketlab.sources.raw import SET_ROWS_SCHEMA
    new = (1, "t", "a", "b", "2", "0", '["F"]', 3.0, "a", dt.datetime(2024, 1, 2))
    old = (1, "t", "a", "b", "0", "2", '["F"]', 3.0, "b", dt.datetime(2024, 1, 1))
    store = TableStore(spark, f"s_{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([new], SET_ROWS_SCHEMA).write.parquet(f"{scratch}/in/a")
    ingest.ingest_sets(spark, f"{scratch}/in/*", store)
    spark.createDataFrame([old, new], SET_ROWS_SCHEMA).write.parquet(f"{scratch}/in/b")
    ingest.ingest_sets(spark, f"{scratch}/in/*", store)
    rows = store.read(ingest.SETS_STATE).collect()
    assert len(rows) == 1 and rows[0]["winner_id"] == "a"
    day = ingest.daily_first_reports(store).collect()
    assert [(str(r["day"]), r["sets"]) for r in day] == [("2024-01-01", 1)]


def test_players_upsert(spark, data_dir, scratch):
    raw = raw_table(spark, f"{data_dir}/odd", "player_rows")
    parts = raw.withColumn("__p", F.col("row_no") % 4)
    for p in range(4):
        parts.where(F.col("__p") == p).drop("__p").write.parquet(f"{scratch}/players/p{p}")
    store = TableStore(spark, f"s_{uuid.uuid4().hex[:8]}")
    ingest.ingest_players(spark, f"{scratch}/players/p[31]", store)
    ingest.ingest_players(spark, f"{scratch}/players/p*", store, max_files_per_trigger=1)
    got = store.read("players_latest").select(*ingest.PLAYER_COLUMNS).collect()
    compare.assert_same_rows(got, [tuple(r) for r in cleaning.clean_players(raw).collect()])


def _part_files(spark, folder):
    """Made-up players and results, with a correction, as folders of part files."""
    players = [(i, f"p{i % 7}", f"tag{i}", "US", "{}") for i in range(20)]
    sets = [(i, "cup", f"p{i % 7}", f"p{(i + 1) % 7}", "2", "0", '["F"]', 3.0, f"p{i % 7}", T0 + dt.timedelta(hours=7 * i))
            for i in range(30)]
    sets.append((3, "cup", "p3", "p4", "0", "2", '["F"]', 3.0, "p4", T0 + dt.timedelta(days=20)))
    for name, rows in zip(("player_rows", "set_rows"), raw_frames(spark, players=players, sets=sets), strict=False):
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_daily_reports_of_a_table_in_part_files(spark, scratch):
    _part_files(spark, scratch)
    days = Counter((T0 + dt.timedelta(hours=7 * i)).date() for i in range(30))
    assert {r.day: r.sets for r in runs.daily_reported_sets(spark, scratch).collect()} == days


def test_players_table_in_part_files(spark, scratch):
    _part_files(spark, scratch)
    got = runs.incremental_players_upsert(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [(i, f"p{i % 7}", f"tag{i}", "US") for i in range(13, 20)]


def test_sets_table_in_part_files(spark, scratch):
    _part_files(spark, scratch)
    got = runs.incremental_sets_ingest(spark, scratch, max_files_per_trigger=2).collect()
    assert len(got) == 30
    compare.assert_same_rows(got, [tuple(r) for r in runs.clean_sets(spark, scratch).collect()])


def test_win_counts_of_a_table_in_part_files(spark, scratch):
    _part_files(spark, scratch)
    wins = Counter("p4" if i == 3 else f"p{i % 7}" for i in range(30))
    assert {r.winner_id: r.wins for r in runs.streaming_win_counts(spark, scratch).collect()} == wins
