"""Physical-plan properties: pushdown, pruning, no Python evaluation, no cartesian products."""

from __future__ import annotations

import pytest

from bracketlab.plans import runs
from rows import raw_frames


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAN_QUERIES = ["clean_sets", "matchup_dataset", "wide_matches", "player_win_records",
                "head_to_head_records", "character_popularity", "tournament_summary",
                "home_country_win_rates", "quarantined_sets", "baseline_win_scores", "roc_curve",
                "approx_distinct_opponents", "explode_character_counts", "data_quality_report"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(runs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_lookups_push_filters(spark, data_dir):
    lookup = _plan(runs.player_lookup(spark, f"{data_dir}/sf0.001", "4096"))
    assert "EqualTo(player_id,4096)" in lookup
    wins = _plan(runs.player_wins(spark, f"{data_dir}/sf0.001", "4096"))
    assert "EqualTo(winner_id,4096)" in wins


def test_dedup_prunes_columns(spark, data_dir):
    plan = _plan(runs.count_wins(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<row_no:bigint,winner_id:string,reported_at:timestamp>" in plan


def test_dedup_drops_older_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(runs.clean_sets(spark, f"{data_dir}/sf0.001"))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")  # below the shuffle in the printed tree


@pytest.fixture
def made_up_tables(spark, scratch):
    for name, rows in zip(("player_rows", "set_rows", "tournament_rows"), raw_frames(spark), strict=True):
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_cells_are_parsed_before_the_shuffle(spark, made_up_tables):
    plan = _plan(runs.clean_sets(spark, made_up_tables))
    assert plan.rindex(" AS id#") > plan.index("Exchange")  # below the shuffle in the printed tree


def test_wide_matches_meet_their_tournaments_last(spark, made_up_tables):
    """Shuffled joins would otherwise carry the tournament's attributes to both players."""
    plan = runs.wide_matches(spark, made_up_tables)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert ["tournament_key" in line for line in joins] == [True, False, False]


def test_frequent_winner_filter_falls_back_to_shuffle_join(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    small = runs.labelled_sets(spark, folder, min_wins=20)
    assert "BroadcastHashJoin" in _plan(small)
    expected = sorted(map(tuple, small.collect()), key=str)
    settings = {"bracketlab.broadcast.maxRows": "1", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        big = runs.labelled_sets(spark, folder, min_wins=20)
        plan = _plan(big)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert sorted(map(tuple, big.collect()), key=str) == expected
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
