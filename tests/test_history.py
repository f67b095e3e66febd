"""Records known before a tournament, and forecasts by year. All rows are invented."""

from __future__ import annotations

import datetime as dt

from bracketlab.ml.forecast import yearly_forecast
from bracketlab.operators.history import prior_form_dataset
from bracketlab.plans import runs
from rows import T0, raw_frames

DAY = dt.timedelta(days=1)


def _set(row_no, tournament, p1, p2, winner, reported_at):
    return (row_no, tournament, p1, p2, "2", "0", None, 3.0, winner, reported_at)


def _form(spark, sets, tournaments):
    _, sets, tournaments = raw_frames(spark, sets=sets, tournaments=tournaments)
    return {r.id: (r.p1_sets, r.p1_wins, r.p2_sets, r.p2_wins, r.met, r.p1_met_wins, r.win)
            for r in prior_form_dataset(sets, tournaments).collect()}


def test_counts_what_was_reported_before_the_start(spark):
    cups = [("early", None, None, None, None, T0), ("late", None, None, None, None, T0 + 10 * DAY)]
    sets = [
        _set(1, "early", "a", "b", "a", T0 + DAY),
        _set(1, "early", "a", "b", "a", T0 + DAY),             # repeated row
        _set(2, "early", "b", "a", "a", T0 + 2 * DAY),
        _set(2, "early", "b", "a", "b", T0 + 3 * DAY),         # corrected before the late cup
        _set(3, "unknown", "a", "c", "a", T0 + 4 * DAY),
        _set(3, "unknown", "a", "c", "c", T0 + 11 * DAY),      # corrected too late to be known
        _set(4, "early", "a", "a", "a", T0 + 5 * DAY),         # both seats: one set, no meeting
        _set(5, "early", "b", "c", None, T0 + 10 * DAY),       # reported at the start itself
        _set(6, "late", "b", "a", "b", T0 + 9 * DAY),          # an early version of the set asked about
        _set(6, "late", "b", "a", "a", T0 + 12 * DAY),
    ]
    form = _form(spark, sets, cups)
    assert set(form) == {1, 2, 6}
    assert form[1] == (0, 0, 0, 0, 0, 0, "P1")
    assert form[6] == (2, 1, 4, 3, 2, 1, "P2")


def test_no_rows_give_no_rows(spark):
    assert _form(spark, [], []) == {}
    _, sets, tournaments = raw_frames(spark, sets=[], tournaments=[])
    assert yearly_forecast(prior_form_dataset(sets, tournaments)).collect() == []


def test_forecasts_learn_from_earlier_years_only(spark, data_dir):
    form = runs.prior_form_dataset(spark, f"{data_dir}/sf0.01").cache()
    found = sorted(yearly_forecast(form).collect())
    assert len(found) > 2
    for before, after in zip(found, found[1:], strict=False):
        assert after.train_sets == before.train_sets + before.test_sets
    for row in found:
        if min(row.train_sets, row.test_sets) >= 1000:
            assert row.roc_auc > 0.7 and row.log_loss < 0.65
    early = sorted(yearly_forecast(form.where(f"year(starts_at) <= {found[1].year}")).collect())
    assert [r[:3] for r in early] == [r[:3] for r in found[:2]]
    assert all(abs(a.log_loss - b.log_loss) < 1e-6 for a, b in zip(early, found, strict=False))


def test_one_label_so_far_gives_no_metrics(spark):
    times = [dt.datetime(2020, 5, 1), dt.datetime(2021, 5, 1), dt.datetime(2022, 5, 1)]
    rows = [(t, 0, 0, 0, 0, 0, 0, win) for t, win in zip(times, ["P1", "P2", "P1"], strict=True)]
    form = spark.createDataFrame(rows, "starts_at timestamp, p1_sets bigint, p1_wins bigint, p2_sets bigint, "
                                       "p2_wins bigint, met bigint, p1_met_wins bigint, win string")
    first, second = sorted(yearly_forecast(form).collect())
    assert tuple(first) == (2021, 1, 1, None, None)
    assert second.train_sets == 2 and second.log_loss is not None and second.roc_auc is None


def test_each_result_is_shuffled_a_few_times_only(spark):
    """Once by set, player and pair of players, and once to bring a set's totals together."""
    cups = [("early", None, None, None, None, T0), ("late", None, None, None, None, T0 + 400 * DAY)]
    sets = [_set(i, "late" if i % 2 else "early", "a", f"p{i}", "a", T0 + i * DAY) for i in range(1, 40)]
    _, sets, tournaments = raw_frames(spark, sets=sets, tournaments=cups)
    form = prior_form_dataset(sets, tournaments)
    plan = form._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 7
    # Totals go on over the turn of a year.
    assert {r.id: r.p1_sets for r in form.collect()}[39] == 38
