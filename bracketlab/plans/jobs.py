"""Batch jobs that write tables: cleaning, the two dataset jobs, the rare-winner
clean-up, quarantine, model training, and a resumable full refresh.

Each job returns (table_name, row_count) rows for the tables it wrote. Writes go
through :class:`TableStore`, so a job either replaces a table whole or leaves it
as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketlab.ml import model as M
from bracketlab.ml.features import model_input_dataset
from bracketlab.operators import accounts, cleaning, datasets, quality
from bracketlab.operators.cleaning import CLEANED_TABLES_CTE
from bracketlab.session import written
from bracketlab.sources.raw import RawTables, load_raw
from bracketlab.sources.tables import TableStore, TableWrite


def clean_raw_files(raw: RawTables, store: TableStore) -> DataFrame:
    """Write players, character_played, sets and tournament as keyed tables.

    All four are staged and their keys validated before any is replaced.
    """
    tables = cleaning.cleaned_tables(raw.players, raw.sets, raw.tournaments)
    writes = [TableWrite(name, df, cleaning.TABLE_KEYS[name]) for name, df in tables.items()]
    return store.counts_frame(store.replace_tables(writes))


def stored_profiles(store: TableStore, with_tag: bool = False) -> DataFrame:
    """players joined with character_played on player_id (players without a main drop out)."""
    players = store.read("players")
    mains = store.read("character_played").withColumnRenamed("player_id", "main_pid")
    joined = players.join(mains, players["player_id"] == mains["main_pid"], "inner")
    cols = ["player_id"] + (["tag"] if with_tag else []) + ["country", "character", "played"]
    return joined.select(*cols)


def build_match_datasets(store: TableStore, min_wins: int = 1000) -> DataFrame:
    """Write players1, players2, trainSetSmash, trainSet and trainSet2 from the cleaned tables."""
    sets, tournaments = store.read("sets"), store.read("tournament")
    counts = store.replace_tables([TableWrite("players1", stored_profiles(store), ["player_id"])])
    # players2 holds the same rows; copying the stored table avoids a second join.
    profiles = store.read("players1")
    counts.update(store.replace_tables([TableWrite("players2", profiles, ["player_id"])]))
    counts.update(store.replace_tables([
        TableWrite("trainSetSmash", datasets.wide_matches(tournaments, sets, stored_profiles(store, True))),
        TableWrite("trainSet", datasets.labelled_sets(sets, min_wins)),
        TableWrite("trainSet2", datasets.matchup_dataset(sets, profiles, min_wins)),
    ]))
    return store.counts_frame(counts)


def build_country_datasets(store: TableStore, min_wins: int = 1000) -> DataFrame:
    """Write trainSetSmash, trainSet (with format) and trainSet3 from the cleaned tables
    and players1."""
    sets, tournaments = store.read("sets"), store.read("tournament")
    profiles = store.read("players1")
    counts = store.replace_tables([
        TableWrite("trainSetSmash", datasets.wide_matches(tournaments, sets, stored_profiles(store, True))),
        TableWrite("trainSet", datasets.labelled_sets(sets, min_wins, with_format=True)),
        TableWrite("trainSet3", datasets.matchup_country_dataset(sets, profiles, tournaments, min_wins)),
    ])
    return store.counts_frame(counts)


def delete_rare_winners(store: TableStore, min_wins: int = 20) -> DataFrame:
    """Replace the stored sets with those not won by a known player with fewer than
    ``min_wins`` wins. The new rows are staged and validated before the swap, so the
    table is never half written."""
    remaining = datasets.without_rare_winners(store.read("sets"), store.read("players"), min_wins)
    store.replace(remaining, "sets", ["id"])
    return store.read("sets")


def quarantine_bad_sets(store: TableStore, table: str = "sets_quarantine") -> DataFrame:
    """Write the stored sets that fail a usability check, with the reason."""
    bad = quality.quarantine_bad_sets(store.read("sets"), store.read("tournament"), store.read("players"))
    store.replace(bad, table, ["id"])
    return store.read(table)


def merge_duplicate_players(store: TableStore) -> DataFrame:
    """Write ``player_persons``, the person behind every stored player id, and ``person_sets``, the
    stored sets with persons in place of player ids. The cleaned tables stay as they are."""
    sets = store.read("sets")
    people = accounts.persons(store.read("players"), stored_profiles(store, with_tag=True), sets)
    store.replace(people, "player_persons", ["player_id"])
    store.replace(accounts.sets_of_persons(sets, store.read("player_persons")), "person_sets", ["id"])
    return store.read("player_persons")


def save_winner_model(store: TableStore, min_wins: int = 1000, max_trees: int = M.MAX_TREES,
                      model_path: str | None = None) -> str | None:
    """Fit the early-stopped classifier on the stored tables; save it, its metrics and parameters.

    Writes ``winner_metrics`` (split, metric, value) and ``winner_trials``, and saves the model
    with its input schema and three example rows. Returns where: ``model_path``, or a new folder
    below the database's own. Without training rows both tables are empty and there is no model.
    A run that was stopped goes on from its last saved trees.
    """
    inputs = written(model_input_dataset(store.read("sets"), stored_profiles(store), min_wins), "model-input")
    try:
        fitted = M.early_stopped_fit(inputs, M.BoostParams(), max_trees)
    except M.NothingToFit:
        store.replace(M.trial_metrics_frame(store.spark, []).drop("trial"), "winner_metrics", ["split", "metric"])
        store.replace(M.trials_frame(store.spark, []), "winner_trials", ["trial"])
        return None
    store.replace(M.split_metrics(fitted.model, inputs), "winner_metrics", ["split", "metric"])
    rows = {(r["split"], r["metric"]): r["value"] for r in store.read("winner_metrics").collect()}
    trial = [{"trial": 1, "params": fitted.params, "trees": fitted.best_trees, "metrics": rows,
              "val_f1": rows.get(("val", "f1")) or 0.0, "is_best": True}]
    store.replace(M.trials_frame(store.spark, trial), "winner_trials", ["trial"])
    path = model_path or f"{_database_location(store)}/winner_model-{uuid.uuid4().hex[:12]}"
    M.save_model(fitted, path, inputs.where(F.col("split") == "train"))
    return path


def winner_model(store: TableStore, min_wins: int = 1000, max_trees: int = M.MAX_TREES,
                 model_path: str | None = None) -> DataFrame:
    """Run :func:`save_winner_model` and return the metrics it wrote."""
    save_winner_model(store, min_wins, max_trees, model_path)
    return store.read("winner_metrics")


def add_trial_results(store: TableStore, run: str, metrics: DataFrame, table: str = "trial_results") -> DataFrame:
    """Put a tuning run's metrics (trial, split, metric, value) into the table that all runs share.

    Only the rows of the same ``run`` are replaced, so runs stay side by side and a repeated run
    changes nothing else. Returns the run's rows.
    """
    rows = metrics.withColumn("run", F.lit(run))
    if store.exists(table):
        rows = store.read(table).where(F.col("run") != run).unionByName(rows)
    store.replace(rows, table, ["run", "trial", "split", "metric"])
    return store.read(table).where(F.col("run") == run).drop("run")


def import_csv_exports(folder: str, store: TableStore) -> DataFrame:
    """Load the site's CSV exports of players, sets and tournaments and write the four cleaned tables.

    The exports carry no report or start times. Cells may hold commas, quotes, line breaks and
    outer spaces; empty cells are missing values. Returns every written set with its tournament's
    name and both players' tags, NULL where they are unknown.
    """
    clean_raw_files(load_raw(store.spark, folder, fmt="csv", multi_line=True), store)
    sets, players = store.read("sets"), store.read("players")
    names = store.read("tournament").select(F.col("key").alias("tournament_key"), "cleaned_name")
    tags = [players.select(F.col("player_id").alias(f"p{seat}_id"), F.col("tag").alias(f"tag{seat}")) for seat in (1, 2)]
    return (sets.join(tags[0], "p1_id", "left").join(tags[1], "p2_id", "left").join(names, "tournament_key", "left")
            .select(*sets.columns, "cleaned_name", "tag1", "tag2"))


def _database_location(store: TableStore) -> str:
    rows = store.spark.sql(f"DESCRIBE DATABASE `{store.database}`").collect()
    info = {r[0]: r[1] for r in rows}
    return info.get("Location", "").rstrip("/")


# Full refresh ----------------------------------------------------------------------

STAGES = ["clean_raw_files", "build_match_datasets", "build_country_datasets", "winner_model"]
STATE_TABLE = "refresh_state"
DATA_TABLES = ["players", "character_played", "sets", "tournament", "players1", "players2",
               "trainSetSmash", "trainSet", "trainSet2", "trainSet3"]


def _finished_stages(store: TableStore) -> set:
    if not store.exists(STATE_TABLE):
        return set()
    return {r["stage"] for r in store.read(STATE_TABLE).collect()}


def _mark_finished(store: TableStore, done: set) -> None:
    rows = [(s,) for s in STAGES if s in done]
    store.replace(store.spark.createDataFrame(rows, "stage string"), STATE_TABLE, ["stage"])


def full_refresh(raw: RawTables, store: TableStore, min_wins: int = 1000,
                 max_trees: int = M.MAX_TREES, fail_after: str | None = None) -> DataFrame:
    """Run cleaning, both dataset jobs and training in dependency order.

    Finished stages are recorded in the ``refresh_state`` table; after a failure,
    running again skips them and resumes at the first unfinished stage. The state is
    cleared once every stage has finished. ``fail_after`` stops the run after the
    named stage (used to rehearse a failure).
    """
    done = _finished_stages(store)
    runners = {
        "clean_raw_files": lambda: clean_raw_files(raw, store),
        "build_match_datasets": lambda: build_match_datasets(store, min_wins),
        "build_country_datasets": lambda: build_country_datasets(store, min_wins),
        "winner_model": lambda: winner_model(store, min_wins, max_trees),
    }
    for stage in STAGES:
        if stage in done:
            continue
        runners[stage]()
        done.add(stage)
        _mark_finished(store, done)
        if fail_after == stage:
            raise RuntimeError(f"stopped after stage {stage}")
    counts = {t: store.read(t).count() for t in DATA_TABLES}
    store.drop(STATE_TABLE)
    return store.counts_frame(counts)


def table_store(spark: SparkSession, database: str | None = None) -> TableStore:
    """A store for the jobs; without a name, a fresh database for this run."""
    return TableStore(spark, database or f"bracketlab_{uuid.uuid4().hex[:8]}")


# Reference SQL (DuckDB dialect) for the row counts the jobs report at their
# default parameters; see ``cleaning.CLEANED_TABLES_CTE``.
_WIDE_COUNT = """(SELECT count(*) FROM tournament_sets ts JOIN profiles a ON a.player_id = ts.p1_id
                  JOIN profiles b ON b.player_id = ts.p2_id)"""
_LABELLED_COUNT = """(SELECT count(*) FROM clean_sets WHERE winner_id IN
                      (SELECT winner_id FROM count_wins WHERE winner_id IS NOT NULL AND wins >= 1000))"""
_MATCHUP_COUNT = """(SELECT count(*) FROM clean_sets s JOIN profiles a ON a.player_id = s.p1_id
                     JOIN profiles b ON b.player_id = s.p2_id WHERE s.winner_id IN
                     (SELECT winner_id FROM count_wins WHERE winner_id IS NOT NULL AND wins >= 1000))"""
_COUNTRY_COUNT = """(SELECT count(*) FROM clean_sets s JOIN profiles a ON a.player_id = s.p1_id
                     JOIN profiles b ON b.player_id = s.p2_id JOIN clean_tournaments t ON t.key = s.tournament_key
                     WHERE s.winner_id IN
                     (SELECT winner_id FROM count_wins WHERE winner_id IS NOT NULL AND wins >= 1000))"""

CLEAN_RAW_FILES_SQL = CLEANED_TABLES_CTE + """
SELECT 'players' AS table_name, (SELECT count(*) FROM clean_players) AS row_count
UNION ALL SELECT 'character_played', (SELECT count(*) FROM mains)
UNION ALL SELECT 'sets', (SELECT count(*) FROM clean_sets)
UNION ALL SELECT 'tournament', (SELECT count(*) FROM clean_tournaments)
"""

BUILD_MATCH_DATASETS_SQL = CLEANED_TABLES_CTE + f"""
SELECT 'players1' AS table_name, (SELECT count(*) FROM profiles) AS row_count
UNION ALL SELECT 'players2', (SELECT count(*) FROM profiles)
UNION ALL SELECT 'trainSetSmash', {_WIDE_COUNT}
UNION ALL SELECT 'trainSet', {_LABELLED_COUNT}
UNION ALL SELECT 'trainSet2', {_MATCHUP_COUNT}
"""

BUILD_COUNTRY_DATASETS_SQL = CLEANED_TABLES_CTE + f"""
SELECT 'trainSetSmash' AS table_name, {_WIDE_COUNT} AS row_count
UNION ALL SELECT 'trainSet', {_LABELLED_COUNT}
UNION ALL SELECT 'trainSet3', {_COUNTRY_COUNT}
"""

FULL_REFRESH_SQL = CLEANED_TABLES_CTE + f"""
SELECT 'players' AS table_name, (SELECT count(*) FROM clean_players) AS row_count
UNION ALL SELECT 'character_played', (SELECT count(*) FROM mains)
UNION ALL SELECT 'sets', (SELECT count(*) FROM clean_sets)
UNION ALL SELECT 'tournament', (SELECT count(*) FROM clean_tournaments)
UNION ALL SELECT 'players1', (SELECT count(*) FROM profiles)
UNION ALL SELECT 'players2', (SELECT count(*) FROM profiles)
UNION ALL SELECT 'trainSetSmash', {_WIDE_COUNT}
UNION ALL SELECT 'trainSet', {_LABELLED_COUNT}
UNION ALL SELECT 'trainSet2', {_MATCHUP_COUNT}
UNION ALL SELECT 'trainSet3', {_COUNTRY_COUNT}
"""
