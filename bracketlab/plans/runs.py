"""Entry points that read the raw exports from a folder and run one query.

Each function takes ``(spark, folder, **parameters)`` and returns a lazy DataFrame.
The folder holds ``player_rows.parquet``, ``set_rows.parquet`` and
``tournament_rows.parquet``. Defaults are the pipeline's own parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketlab.functions.hashing import DEFAULT_SEED
from bracketlab.functions.parsing import utc_day
from bracketlab.ml import explain
from bracketlab.ml import model as M
from bracketlab.ml.features import mode_imputed_features as mode_imputed
from bracketlab.operators import approx, champions, cleaning, datasets, explore, history, quality, ratings, stats
from bracketlab.plans import jobs
from bracketlab.session import written
from bracketlab.sources.raw import load_raw, raw_table


def _players(spark, folder):
    return raw_table(spark, folder, "player_rows")


def _sets(spark, folder):
    return raw_table(spark, folder, "set_rows")


def _tournaments(spark, folder):
    return raw_table(spark, folder, "tournament_rows")


# Cleaning ---------------------------------------------------------------------

def clean_players(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_players(_players(spark, folder))


def main_characters(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.main_characters(_players(spark, folder), "max")


def main_characters_last_positive(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.main_characters(_players(spark, folder), "last_positive")


def main_strategy_differences(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.main_strategy_differences(_players(spark, folder))


def explode_character_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.explode_character_counts(_players(spark, folder))


def clean_sets(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sets(_sets(spark, folder))


def clean_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_tournaments(_tournaments(spark, folder))


def clean_tournaments_recoded(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_tournaments(_tournaments(spark, folder), recode=True)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return cleaning.key_violations(raw.players, raw.sets, raw.tournaments)


def table_schemas(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return cleaning.table_schemas(spark, raw.players, raw.sets, raw.tournaments)


# Datasets ---------------------------------------------------------------------

def player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.player_profiles(_players(spark, folder))


def tournament_sets(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.tournament_sets(clean_tournaments(spark, folder), clean_sets(spark, folder))


def wide_matches(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.wide_matches(clean_tournaments(spark, folder), clean_sets(spark, folder),
                                 cleaning.player_profiles(_players(spark, folder), with_tag=True))


def labelled_sets(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    raw = _sets(spark, folder)
    return datasets.labelled_sets(cleaning.clean_sets(raw), min_wins, raw_sets=raw)


def labelled_sets_with_format(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    raw = _sets(spark, folder)
    return datasets.labelled_sets(cleaning.clean_sets(raw), min_wins, with_format=True, raw_sets=raw)


def matchup_dataset(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    raw = _sets(spark, folder)
    return datasets.matchup_dataset(cleaning.clean_sets(raw), player_profiles(spark, folder), min_wins,
                                    raw_sets=raw)


def matchup_country_dataset(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    raw = _sets(spark, folder)
    return datasets.matchup_country_dataset(cleaning.clean_sets(raw), player_profiles(spark, folder),
                                            clean_tournaments(spark, folder), min_wins, raw_sets=raw)


def sets_without_rare_winners(spark: SparkSession, folder: str, min_wins: int = 20) -> DataFrame:
    return datasets.without_rare_winners(clean_sets(spark, folder), clean_players(spark, folder), min_wins)


def prior_form_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return history.prior_form_dataset(_sets(spark, folder), _tournaments(spark, folder))


# Exploration ------------------------------------------------------------------

def player_lookup(spark: SparkSession, folder: str, player_id: str = "4096") -> DataFrame:
    return explore.player_lookup(player_profiles(spark, folder), player_id)


def player_wins(spark: SparkSession, folder: str, player_id: str = "4096") -> DataFrame:
    won = cleaning.clean_sets_won_by(_sets(spark, folder), player_id)
    return explore.player_wins(clean_tournaments(spark, folder), won, player_id)


def count_wins(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.count_wins(clean_sets(spark, folder))


def frequent_winners(spark: SparkSession, folder: str, min_wins: int = 20) -> DataFrame:
    return datasets.frequent_winners(clean_sets(spark, folder), min_wins)


def count_frequent_winners(spark: SparkSession, folder: str, min_wins: int = 100) -> DataFrame:
    return explore.count_frequent_winners(clean_sets(spark, folder), min_wins)


def count_frequent_winner_sets(spark: SparkSession, folder: str, min_wins: int = 20) -> DataFrame:
    return explore.count_frequent_winner_sets(clean_tournaments(spark, folder), clean_sets(spark, folder),
                                              min_wins)


def count_distinct_winners(spark: SparkSession, folder: str) -> DataFrame:
    return explore.count_distinct_winners(clean_sets(spark, folder))


def wins_per_player(spark: SparkSession, folder: str) -> DataFrame:
    return explore.wins_per_player(clean_players(spark, folder), clean_sets(spark, folder))


def players_with_many_wins(spark: SparkSession, folder: str, more_than: int = 17) -> DataFrame:
    return explore.players_with_many_wins(clean_players(spark, folder), clean_sets(spark, folder), more_than)


def players_with_few_wins(spark: SparkSession, folder: str, below: int = 20) -> DataFrame:
    return explore.players_with_few_wins(clean_players(spark, folder), clean_sets(spark, folder), below)


def _set_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _sets(spark, folder).select(F.col("row_no").alias("id")).distinct()


def preview_sets(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    few = explore.preview_sets(_set_ids(spark, folder), n)
    return explore.preview_sets(cleaning.clean_sets_among(_sets(spark, folder), few), n)


def sample_sets(spark: SparkSession, folder: str, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    few = explore.sample_sets(_set_ids(spark, folder), n, seed)
    return explore.sample_sets(cleaning.clean_sets_among(_sets(spark, folder), few), n, seed)


# Statistics -------------------------------------------------------------------

def player_win_records(spark: SparkSession, folder: str) -> DataFrame:
    return stats.player_win_records(clean_sets(spark, folder))


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    return stats.head_to_head_records(clean_sets(spark, folder))


def character_matchup_table(spark: SparkSession, folder: str) -> DataFrame:
    return stats.character_matchup_table(clean_sets(spark, folder), player_profiles(spark, folder))


def character_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return stats.character_popularity(_players(spark, folder))


def secondary_characters(spark: SparkSession, folder: str) -> DataFrame:
    return stats.secondary_characters(_players(spark, folder))


def tournament_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.tournament_summary(clean_tournaments(spark, folder), clean_sets(spark, folder))


def home_country_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return stats.home_country_win_rates(clean_tournaments(spark, folder), clean_sets(spark, folder),
                                        clean_players(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_players(clean_sets(spark, folder))


def approx_distinct_opponents(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_opponents(clean_sets(spark, folder))


def approx_win_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_win_count_quantiles(clean_sets(spark, folder))


def approx_top_winners(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return approx.approx_top_winners(clean_sets(spark, folder), k)


# Quality ----------------------------------------------------------------------

def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = load_raw(spark, folder)
    return quality.data_quality_report(raw.players, raw.sets, raw.tournaments,
                                       cleaning.clean_sets(raw.sets),
                                       cleaning.clean_tournaments(raw.tournaments))


def quarantined_sets(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_bad_sets(clean_sets(spark, folder), clean_tournaments(spark, folder),
                                       clean_players(spark, folder))


def set_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return quality.set_corrections(_sets(spark, folder))


def late_set_reports(spark: SparkSession, folder: str, max_delay_hours: float = 168) -> DataFrame:
    return quality.late_set_reports(_sets(spark, folder), _tournaments(spark, folder), max_delay_hours)


# Model -----------------------------------------------------------------------

def split_assignment(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    from bracketlab.ml.features import split_assignment as split_ids
    return split_ids(clean_sets(spark, folder), seed)


def model_input_dataset(spark: SparkSession, folder: str, min_wins: int = 1000,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    from bracketlab.ml.features import model_input_dataset as build
    raw = _sets(spark, folder)
    return build(cleaning.clean_sets(raw), player_profiles(spark, folder), min_wins, seed, raw_sets=raw)


def _checkpointed_model_input(spark: SparkSession, folder: str, min_wins: int) -> DataFrame:
    """The model input written once to the checkpoint folder, for queries that read
    it several times (training statistics, then the rows themselves)."""
    from bracketlab.session import checkpoint_root
    checkpoint_root(spark)
    return model_input_dataset(spark, folder, min_wins).checkpoint(eager=True)


def feature_matrix(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    from bracketlab.ml.features import feature_matrix as features
    return features(_checkpointed_model_input(spark, folder, min_wins))


def mode_imputed_features(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    from bracketlab.ml.features import mode_imputed_features as impute
    return impute(_checkpointed_model_input(spark, folder, min_wins))


def baseline_win_scores(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    """Stand-in scores. The model input is read several times (the size check of the
    win table, and each metric over the scores), so it is checkpointed once to the
    cluster's checkpoint folder instead of being rebuilt from the raw tables."""
    from bracketlab.ml.evaluation import baseline_win_scores as scores
    return scores(_checkpointed_model_input(spark, folder, min_wins))


def classification_metrics(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    from bracketlab.ml import evaluation
    return evaluation.classification_metrics(baseline_win_scores(spark, folder, min_wins))


def split_metric_comparison(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    from bracketlab.ml import evaluation
    return evaluation.split_metric_comparison(classification_metrics(spark, folder, min_wins))


def confusion_matrix(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    from bracketlab.ml import evaluation
    return evaluation.confusion_matrix(baseline_win_scores(spark, folder, min_wins))


def roc_curve(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    from bracketlab.ml import evaluation
    return evaluation.roc_curve(baseline_win_scores(spark, folder, min_wins))


def precision_recall_curve(spark: SparkSession, folder: str, min_wins: int = 1000) -> DataFrame:
    from bracketlab.ml import evaluation
    return evaluation.precision_recall_curve(baseline_win_scores(spark, folder, min_wins))


def yearly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How well each year's sets can be predicted from earlier years. The dataset is
    written once to the checkpoint folder, since every year's fit reads it."""
    from bracketlab.ml import forecast
    return forecast.yearly_forecast(written(prior_form_dataset(spark, folder), "prior-form"))


# Ratings ------------------------------------------------------------------------

def player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's strength from all results at once."""
    return ratings.player_ratings(clean_sets(spark, folder))


def skill_adjusted_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Wins per character pair beside those that the players' ratings predict."""
    sets = written(clean_sets(spark, folder), "clean-sets")
    return ratings.skill_adjusted_matchups(sets, player_profiles(spark, folder), ratings.player_ratings(sets))


def rating_history(spark: SparkSession, folder: str, drift: float = 0.25) -> DataFrame:
    """Every player's strength in each calendar year (UTC) of the tournaments they played."""
    years = _tournaments(spark, folder).groupBy(F.col("key").alias("tournament_key")).agg(
        F.min("starts_at").alias("at")).select("tournament_key", F.year(utc_day("at")).alias("year"))
    return ratings.rating_history(clean_sets(spark, folder).join(years, "tournament_key"), drift)


def tournament_champions(spark: SparkSession, folder: str, final_names=champions.FINAL_NAMES) -> DataFrame:
    """Winner and runner-up of every tournament's deciding grand final."""
    return champions.tournament_champions(_sets(spark, folder), _tournaments(spark, folder), _players(spark, folder), final_names)


# Boosted-tree model ------------------------------------------------------------
# A fit keeps its trees below ``spark.checkpoint.dir`` under a digest of its input and
# parameters. Functions that need the same fit load it, and a stopped one goes on.

def _model_input(spark: SparkSession, folder: str, min_wins: int) -> DataFrame:
    return written(model_input_dataset(spark, folder, min_wins), "model-input")


def train_winner_classifier(spark: SparkSession, folder: str, min_wins: int = 1000,
                            n_trees: int | None = None) -> DataFrame:
    """Validation and test predictions of a classifier of exactly ``n_trees`` trees,
    fitted on the training split only."""
    inputs = _model_input(spark, folder, min_wins)
    try:
        fitted = M.fit_fixed(inputs, n_trees=n_trees or M.MAX_TREES)
    except M.NothingToFit:
        return spark.createDataFrame([], "id bigint, split string, prob_p2 double, predicted string")
    return M.score(fitted.model, inputs.where("split IN ('val', 'test')")).select("id", "split", "prob_p2", "predicted")


def early_stopped_classifier(spark: SparkSession, folder: str, min_wins: int = 1000,
                             max_trees: int | None = None) -> DataFrame:
    """How many trees early stopping keeps, how many it fitted, and the best validation loss."""
    rows = []
    try:
        fitted = M.early_stopped_fit(_model_input(spark, folder, min_wins), max_trees=max_trees or M.MAX_TREES)
        rows.append((fitted.best_trees, fitted.trees_fitted, fitted.best_val_log_loss))
    except M.NothingToFit:
        pass  # no row: there is nothing to choose from
    return spark.createDataFrame(rows, "best_trees int, trees_fitted int, best_val_log_loss double")


def _score_all(spark: SparkSession, folder: str, min_wins: int, max_trees: int | None) -> DataFrame:
    inputs = _model_input(spark, folder, min_wins)
    try:
        return M.score(M.early_stopped_fit(inputs, max_trees=max_trees or M.MAX_TREES).model, inputs)
    except M.NothingToFit:  # rows to score, but none to learn from
        return inputs.where(F.lit(False)).selectExpr("*", "0.0D AS prob_p1", "0.0D AS prob_p2", "'' AS predicted")


def predict_winners(spark: SparkSession, folder: str, min_wins: int = 1000, max_trees: int | None = None) -> DataFrame:
    """The predicted winning seat of every row of the model input."""
    return _score_all(spark, folder, min_wins, max_trees).select("id", "predicted")


def winner_probabilities(spark: SparkSession, folder: str, min_wins: int = 1000,
                         max_trees: int | None = None) -> DataFrame:
    """Both seats' chances for every row of the model input."""
    return _score_all(spark, folder, min_wins, max_trees).select("id", "prob_p1", "prob_p2")


def _saved_model(spark: SparkSession, folder: str, min_wins: int, max_trees: int | None) -> str | None:
    """Path of a winner model fitted on a folder's tables, None if there is nothing to fit on."""
    return jobs.save_winner_model(_cleaned_store(spark, folder, None), min_wins, max_trees or M.MAX_TREES)


def score_with_saved_model(spark: SparkSession, folder: str, min_wins: int = 1000,
                           max_trees: int | None = None, model_path: str | None = None) -> DataFrame:
    """Score every row of the model input with a saved copy of the classifier: that at
    ``model_path``, or one that is fitted and saved first."""
    path = model_path or _saved_model(spark, folder, min_wins, max_trees)
    if path is None:
        return spark.createDataFrame([], "id bigint, predicted string, prob_p2 double")
    return M.score_saved(spark, path, model_input_dataset(spark, folder, min_wins))


def score_new_sets(spark: SparkSession, folder: str, min_wins: int = 1000, max_trees: int | None = None,
                   model_path: str | None = None) -> DataFrame:
    """Score the sets between players with profiles that the winner model has never seen.

    The model at ``model_path`` is only loaded; without a path one is fitted and saved first.
    """
    path = model_path or _saved_model(spark, folder, min_wins, max_trees)
    if path is None:
        return spark.createDataFrame([], "id bigint, prob_p2 double, predicted string")
    sets, profiles = clean_sets(spark, folder), player_profiles(spark, folder)
    new = datasets.new_matchups(sets, profiles, min_wins, raw_sets=_sets(spark, folder))
    return M.score_saved(spark, path, new).select("id", "prob_p2", "predicted")


def tune_winner_model(spark: SparkSession, folder: str, min_wins: int = 1000, max_evals: int = 1,
                      max_trees: int | None = None) -> DataFrame:
    """Parameters and validation F1 of every trial of a parameter search."""
    return M.trials_frame(spark, _trials(spark, folder, min_wins, max_evals, max_trees))


def trial_results(spark: SparkSession, folder: str, min_wins: int = 1000, max_evals: int = 1,
                  max_trees: int | None = None, database: str | None = None, run: str = "latest") -> DataFrame:
    """Every trial's metrics on train, val and test, written to the table that all runs share
    in place of an earlier run of the same name, and read back."""
    trials = _trials(spark, folder, min_wins, max_evals, max_trees)
    return jobs.add_trial_results(jobs.table_store(spark, database), run, M.trial_metrics_frame(spark, trials))


def _trials(spark: SparkSession, folder: str, min_wins: int, max_evals: int, max_trees: int | None) -> list:
    try:
        return M.tune(_model_input(spark, folder, min_wins), max_evals, max_trees or M.MAX_TREES)[0]
    except M.NothingToFit:
        return []


# Jobs that write tables ----------------------------------------------------------
# Without a database name each call writes into a fresh database of its own.

def clean_raw_files(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    return jobs.clean_raw_files(load_raw(spark, folder), jobs.table_store(spark, database))


def _cleaned_store(spark, folder, database):
    store = jobs.table_store(spark, database)
    jobs.clean_raw_files(load_raw(spark, folder), store)
    return store


def build_match_datasets(spark: SparkSession, folder: str, min_wins: int = 1000,
                         database: str | None = None) -> DataFrame:
    return jobs.build_match_datasets(_cleaned_store(spark, folder, database), min_wins)


def build_country_datasets(spark: SparkSession, folder: str, min_wins: int = 1000,
                           database: str | None = None) -> DataFrame:
    store = _cleaned_store(spark, folder, database)
    jobs.build_match_datasets(store, min_wins)
    return jobs.build_country_datasets(store, min_wins)


def delete_rare_winners(spark: SparkSession, folder: str, min_wins: int = 20,
                        database: str | None = None) -> DataFrame:
    return jobs.delete_rare_winners(_cleaned_store(spark, folder, database), min_wins)


def quarantine_bad_sets(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    return jobs.quarantine_bad_sets(_cleaned_store(spark, folder, database))


def merge_duplicate_players(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The person behind every player id; also writes the sets under person ids."""
    return jobs.merge_duplicate_players(_cleaned_store(spark, folder, database))


def winner_model(spark: SparkSession, folder: str, min_wins: int = 1000, max_trees: int | None = None,
                 database: str | None = None) -> DataFrame:
    bound = max_trees or M.MAX_TREES
    return jobs.winner_model(_cleaned_store(spark, folder, database), min_wins, bound)


def full_refresh(spark: SparkSession, folder: str, min_wins: int = 1000, max_trees: int | None = None,
                 database: str | None = None) -> DataFrame:
    bound = max_trees or M.MAX_TREES
    return jobs.full_refresh(load_raw(spark, folder), jobs.table_store(spark, database), min_wins, bound)


# Streaming ingest ------------------------------------------------------------------
# The raw table files are the stream's source; every call ingests into a fresh
# database unless one is named (then a rerun resumes from the stream checkpoint).

def incremental_sets_ingest(spark: SparkSession, folder: str, database: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    from bracketlab.streaming import ingest
    store = jobs.table_store(spark, database)
    ingest.ingest_sets(spark, folder, store, max_files_per_trigger, name_glob="set_rows*.parquet")
    return store.read(ingest.SETS_STATE).select(*ingest.SET_COLUMNS)


def incremental_players_upsert(spark: SparkSession, folder: str, database: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    from bracketlab.streaming import ingest
    store = jobs.table_store(spark, database)
    ingest.ingest_players(spark, folder, store, max_files_per_trigger=max_files_per_trigger,
                          name_glob="player_rows*.parquet")
    return store.read("players_latest").select(*ingest.PLAYER_COLUMNS)


def streaming_win_counts(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    from bracketlab.streaming import ingest
    store = jobs.table_store(spark, database)
    ingest.ingest_sets(spark, folder, store, name_glob="set_rows*.parquet")
    return ingest.win_counts(store)


def daily_reported_sets(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    from bracketlab.streaming import ingest
    store = jobs.table_store(spark, database)
    ingest.ingest_sets(spark, folder, store, name_glob="set_rows*.parquet")
    return ingest.daily_first_reports(store)


# Explanation ------------------------------------------------------------------------

def shapley_values(spark: SparkSession, folder: str, min_wins: int = 1000, max_trees: int | None = None,
                   model_path: str | None = None) -> DataFrame:
    """How much each feature moves every validation set's log-odds, against all training rows."""
    path = model_path or _saved_model(spark, folder, min_wins, max_trees)
    if path is None:
        return spark.createDataFrame([], explain.SHAPLEY_SCHEMA)
    inputs = _model_input(spark, folder, min_wins)
    filled = inputs.select("id", "split", "p1_id", "p2_id").join(mode_imputed(inputs), "id")
    return explain.shapley_values(M.load_model(spark, path)[0], filled.where("split = 'val'"), filled.where("split = 'train'"))


def feature_importance(spark: SparkSession, folder: str, min_wins: int = 1000, max_trees: int | None = None,
                       model_path: str | None = None) -> DataFrame:
    """The model's features by how strongly they move its predictions."""
    return explain.feature_importance(shapley_values(spark, folder, min_wins, max_trees, model_path))
