"""Each query against its DuckDB reference SQL over the same files (multiset compare)."""

from __future__ import annotations

import pytest

from bracketlab.ml import features
from bracketlab.operators import accounts, champions, cleaning, datasets, explore, history, quality, stats
from bracketlab.plans import runs
from bracketlab.streaming import ingest
import compare

SQL = {
    "clean_players": cleaning.CLEAN_PLAYERS_SQL,
    "main_characters": cleaning.MAIN_CHARACTERS_SQL,
    "main_characters_last_positive": cleaning.MAIN_CHARACTERS_LAST_POSITIVE_SQL,
    "main_strategy_differences": cleaning.MAIN_STRATEGY_DIFFERENCES_SQL,
    "explode_character_counts": cleaning.EXPLODE_CHARACTER_COUNTS_SQL,
    "clean_sets": cleaning.CLEAN_SETS_SQL,
    "clean_tournaments": cleaning.CLEAN_TOURNAMENTS_SQL,
    "clean_tournaments_recoded": cleaning.CLEAN_TOURNAMENTS_RECODED_SQL,
    "key_violations": cleaning.KEY_VIOLATIONS_SQL,
    "table_schemas": cleaning.TABLE_SCHEMAS_SQL,
    "player_profiles": datasets.PLAYER_PROFILES_SQL,
    "tournament_sets": datasets.TOURNAMENT_SETS_SQL,
    "wide_matches": datasets.WIDE_MATCHES_SQL,
    "labelled_sets": datasets.LABELLED_SETS_SQL,
    "labelled_sets_with_format": datasets.LABELLED_SETS_WITH_FORMAT_SQL,
    "matchup_dataset": datasets.MATCHUP_DATASET_SQL,
    "matchup_country_dataset": datasets.MATCHUP_COUNTRY_DATASET_SQL,
    "sets_without_rare_winners": datasets.DELETE_RARE_WINNERS_SQL,
    "player_lookup": explore.PLAYER_LOOKUP_SQL,
    "player_wins": explore.PLAYER_WINS_SQL,
    "count_wins": explore.COUNT_WINS_SQL,
    "frequent_winners": explore.FREQUENT_WINNERS_SQL,
    "count_frequent_winners": explore.COUNT_FREQUENT_WINNERS_SQL,
    "count_frequent_winner_sets": explore.COUNT_FREQUENT_WINNER_SETS_SQL,
    "count_distinct_winners": explore.COUNT_DISTINCT_WINNERS_SQL,
    "wins_per_player": explore.WINS_PER_PLAYER_SQL,
    "players_with_many_wins": explore.PLAYERS_WITH_MANY_WINS_SQL,
    "players_with_few_wins": explore.PLAYERS_WITH_FEW_WINS_SQL,
    "preview_sets": explore.PREVIEW_SETS_SQL,
    "sample_sets": explore.SAMPLE_SETS_SQL,
    "player_win_records": stats.PLAYER_WIN_RECORDS_SQL,
    "head_to_head_records": stats.HEAD_TO_HEAD_RECORDS_SQL,
    "character_matchup_table": stats.CHARACTER_MATCHUP_TABLE_SQL,
    "character_popularity": stats.CHARACTER_POPULARITY_SQL,
    "secondary_characters": stats.SECONDARY_CHARACTERS_SQL,
    "prior_form_dataset": history.PRIOR_FORM_DATASET_SQL,
    "tournament_champions": champions.TOURNAMENT_CHAMPIONS_SQL,
    "merge_duplicate_players": accounts.MERGE_DUPLICATE_PLAYERS_SQL,
    "tournament_summary": stats.TOURNAMENT_SUMMARY_SQL,
    "home_country_win_rates": stats.HOME_COUNTRY_WIN_RATES_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "quarantined_sets": quality.QUARANTINE_BAD_SETS_SQL,
    "set_corrections": quality.SET_CORRECTIONS_SQL,
    "late_set_reports": quality.LATE_SET_REPORTS_SQL,
    "split_assignment": features.SPLIT_ASSIGNMENT_SQL,
    "model_input_dataset": features.MODEL_INPUT_DATASET_SQL,
    "feature_matrix": features.FEATURE_MATRIX_SQL,
    "mode_imputed_features": features.MODE_IMPUTED_FEATURES_SQL,
    "incremental_sets_ingest": ingest.INCREMENTAL_SETS_INGEST_SQL,
    "incremental_players_upsert": ingest.INCREMENTAL_PLAYERS_UPSERT_SQL,
    "streaming_win_counts": ingest.STREAMING_WIN_COUNTS_SQL,
    "daily_reported_sets": ingest.DAILY_REPORTED_SETS_SQL,
}

# The odd tables hold nulls, repeats and repeated keys; sf0.01 carries enough
# winners for the 1000-win threshold of the model queries.
FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    got = getattr(runs, name)(spark, path).collect()
    compare.assert_same_rows(got, compare.duck_rows(path, SQL[name]))
