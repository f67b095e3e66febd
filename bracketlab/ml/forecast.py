"""An honest test of forecasting: each year's sets, predicted from earlier years only."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketlab.functions.parsing import utc_day
from bracketlab.ml.evaluation import classification_metrics

REGULARISATION = 1e-4


def _log_odds(wins: Column, sets: Column) -> Column:
    """Smoothed log odds of winning; zero without history."""
    return F.log((wins + 1) / (sets - wins + 1))


def form_features() -> dict[str, Column]:
    """What the model sees of a set: records and experience of both seats, and their meetings."""
    return {
        "p1_form": _log_odds(F.col("p1_wins"), F.col("p1_sets")),
        "p2_form": _log_odds(F.col("p2_wins"), F.col("p2_sets")),
        "p1_experience": F.log1p("p1_sets"),
        "p2_experience": F.log1p("p2_sets"),
        "meetings": _log_odds(F.col("p1_met_wins"), F.col("met")),
    }


def yearly_forecast(form: DataFrame) -> DataFrame:
    """Per calendar year (UTC) but the first: sets fitted on and predicted, log loss and AUC.

    ``form`` is the prior-form dataset, stored, as every year's fit reads it again. A
    logistic regression is fitted on all earlier years. Both metrics are NULL where those
    hold one label only. No rows, or rows of one year, give no rows.
    """
    features = form_features()
    rows = form.select(F.year(utc_day("starts_at")).alias("split"), "win", (F.col("win") == "P2").cast("double").alias("label"),
                       *[column.alias(name) for name, column in features.items()])
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    # One row a calendar year.
    years = sorted(rows.groupBy("split").agg(F.count("*").alias("n"), F.sum("label").alias("p2")).collect())
    spark, counts, scored = form.sparkSession, [], None
    seen = seen_p2 = 0
    for year, n, p2 in years:
        if seen:
            counts.append((year, seen, n))
        if 0 < seen_p2 < seen:
            model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(rows.where(F.col("split") < year))
            found = model.transform(rows.where(F.col("split") == year)).select(
                "split", "win", vector_to_array("probability")[1].alias("score"))
            scored = found if scored is None else scored.union(found)
        seen, seen_p2 = seen + n, seen_p2 + p2
    sizes = spark.createDataFrame(counts, "year int, train_sets bigint, test_sets bigint")
    if scored is None:
        return sizes.select("*", F.lit(None).cast("double").alias("log_loss"), F.lit(None).cast("double").alias("roc_auc"))
    metrics = classification_metrics(scored).groupBy(F.col("split").alias("year")).pivot(
        "metric", ["log_loss", "roc_auc"]).agg(F.first("value"))
    return sizes.join(metrics, "year", "left").select("year", "train_sets", "test_sets", "log_loss", "roc_auc")
