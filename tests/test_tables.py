"""Keyed table writes: validation before any swap, properties, write-back."""

from __future__ import annotations

import uuid

import pytest

from bracketlab.plans import jobs
from bracketlab.sources.raw import load_raw
from bracketlab.sources.tables import KeyViolation, TableStore, TableWrite


@pytest.fixture
def store(spark):
    return TableStore(spark, f"t_{uuid.uuid4().hex[:8]}")


def test_replace_records_key_and_note(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert store.replace(df, "things", ["id"]) == 2
    props = store.properties("things")
    assert props["bracketlab.primary_key"] == "id" and props["bracketlab.note"] == "init"
    assert store.replace(df.where("id = 1"), "things", ["id"]) == 1
    assert store.read("things").count() == 1


def test_bad_key_leaves_every_table_intact(spark, store):
    good = spark.createDataFrame([(1, "a")], "id long, v string")
    store.replace(good, "first", ["id"])
    store.replace(good, "second", ["id"])
    repeated = spark.createDataFrame([(1, "a"), (1, "b")], "id long, v string")
    null_key = spark.createDataFrame([(None, "a")], "id long, v string")
    for bad in (repeated, null_key):
        with pytest.raises(KeyViolation, match="second"):
            store.replace_tables([TableWrite("first", good.union(good.selectExpr("2 AS id", "v")), ["id"]),
                                  TableWrite("second", bad, ["id"])])
        assert store.read("first").count() == 1
        assert store.read("second").count() == 1
    leftovers = [t.name for t in spark.catalog.listTables(store.database) if "staging" in t.name]
    assert leftovers == []


def test_clean_raw_files_is_repeatable(spark, data_dir):
    store = jobs.table_store(spark)
    raw = load_raw(spark, f"{data_dir}/sf0.001")
    first = {r["table_name"]: r["row_count"] for r in jobs.clean_raw_files(raw, store).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.clean_raw_files(raw, store).collect()}
    assert first == second
    assert set(first) == {"players", "character_played", "sets", "tournament"}
    for name, key in (("players", "player_id"), ("sets", "id"), ("tournament", "key")):
        assert store.properties(name)["bracketlab.primary_key"] == key


def test_delete_rare_winners_writes_back(spark, data_dir):
    store = jobs.table_store(spark)
    jobs.clean_raw_files(load_raw(spark, f"{data_dir}/sf0.001"), store)
    before = store.read("sets").count()
    remaining = jobs.delete_rare_winners(store, 20).count()
    assert 0 < remaining < before
    assert store.read("sets").count() == remaining
    assert store.properties("sets")["bracketlab.primary_key"] == "id"


def test_full_refresh_resumes(spark, data_dir):
    store = jobs.table_store(spark)
    raw = load_raw(spark, f"{data_dir}/sf0.01")
    with pytest.raises(RuntimeError):
        jobs.full_refresh(raw, store, max_trees=3, fail_after="build_country_datasets")
    assert jobs._finished_stages(store) == {"clean_raw_files", "build_match_datasets", "build_country_datasets"}
    players_before = store.read("players").inputFiles()
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(raw, store, max_trees=3).collect()}
    assert store.read("players").inputFiles() == players_before  # not rewritten on resume
    assert counts["trainSet"] == counts["trainSet"] and len(counts) == 10
    assert store.exists("winner_metrics") and not store.exists("refresh_state")


def test_replace_partitions_touches_only_given_buckets(spark, store):
    first = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (11, "c", 1), (21, "d", 2)],
                                  "id long, v string, bucket long")
    store.replace(first, "keyed", ["id"], partition_by=["bucket"])
    assert store.read("keyed").count() == 4
    update = spark.createDataFrame([(1, "A", 0), (3, "new", 0)], "id long, v string, bucket long")
    assert store.replace_partitions(update, "keyed", "bucket", ["id"]) == 2
    got = {r["id"]: r["v"] for r in store.read("keyed").collect()}
    assert got == {1: "A", 3: "new", 11: "c", 21: "d"}
    repeated = spark.createDataFrame([(11, "x", 1), (11, "y", 1)], "id long, v string, bucket long")
    with pytest.raises(KeyViolation):
        store.replace_partitions(repeated, "keyed", "bucket", ["id"])
    assert {r["id"]: r["v"] for r in store.read("keyed").collect()} == got
    assert [t.name for t in spark.catalog.listTables(store.database) if "staging" in t.name] == []


@pytest.mark.parametrize("stop_at", ["first rename", "second rename", "drop"])
def test_stopped_replacement_leaves_a_readable_table(spark, store, monkeypatch, stop_at):
    old, new = (spark.createDataFrame([(i, v)], "id long, v string") for i, v in ((1, "old"), (2, "new")))
    store.replace(old, "things", ["id"])
    calls = {"rename": store._rename, "drop": store.drop, "renamed": 0}

    def rename(a, b):
        calls["renamed"] += 1
        if (stop_at, calls["renamed"]) in {("first rename", 1), ("second rename", 2)}:
            raise KeyboardInterrupt
        calls["rename"](a, b)

    def drop(name):
        if stop_at == "drop" and name.endswith("__backup"):
            raise KeyboardInterrupt
        calls["drop"](name)
    monkeypatch.setattr(store, "_rename", rename)
    monkeypatch.setattr(store, "drop", drop)
    with pytest.raises(KeyboardInterrupt):
        store.replace(new, "things", ["id"])
    rows = TableStore(spark, store.database).read("things").collect()
    assert [r.v for r in rows] == (["new"] if stop_at == "drop" else ["old"])


def test_replacement_without_a_key_is_held_against_the_stored_one(spark, store):
    store.replace(spark.createDataFrame([(1, "a")], "id long, v string"), "things", ["id"])
    with pytest.raises(KeyViolation):
        store.replace(spark.createDataFrame([(1, "a"), (1, "b")], "id long, v string"), "things")
    store.replace(spark.createDataFrame([(3, "c")], "id long, v string"), "things")
    assert store.key_of("things") == ["id"]
