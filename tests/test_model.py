"""Model laws on a small, fast fit: statistics from train only, early-stopping rule,
probabilities, and an exact save/load round trip."""

from __future__ import annotations

import math
import random
import uuid

import pytest
from pyspark.sql import functions as F

from bracketlab.functions.hashing import hash_bucket, split_of_bucket
from bracketlab.ml import features as FE
from bracketlab.plans import runs


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return runs.model_input_dataset(spark, f"{data_dir}/sf0.01").persist()


def test_ids_are_read_as_decimal_numbers_only(spark):
    # Made-up ids that a plain cast would read as 12 and 8.
    rows = [(i, p, "1", "a", "a", "x", "P1", "train") for i, p in enumerate(("12d", "0x1p3", "4", "8", "1e999"))]
    df = spark.createDataFrame(rows, "id long, p1_id string, p2_id string, c1 string, c2 string, "
                                     "location_names string, win string, split string")
    got = {r["id"]: r["p1_num"] for r in FE.feature_matrix(df).collect()}
    assert got[0] == got[1] == got[4] == 0.0 and got[2] == -got[3] != 0


def test_split_ignores_partitioning(spark, data_dir):
    sets = runs.clean_sets(spark, f"{data_dir}/sf0.01")
    a = FE.split_assignment(sets)
    b = FE.split_assignment(sets.repartition(13, "winner_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert abs(counts["train"] / sum(counts.values()) - 0.6) < 0.02


def test_feature_statistics_come_from_train(spark):
    # Made-up ids: 1, 'guest' and 3 read as 1, mean 2, 3 -> -1.2247, 0, 1.2247 (population deviation).
    rows = [(1, "1", "9", "a", "b", "x", "P1", "train"), (2, "guest", "9", "b", "a", None, "P2", "train"),
            (3, "3", "9", "a", "a", "x", "P2", "train"), (4, "5", "9", "z", None, "y", "P1", "test")]
    df = spark.createDataFrame(rows, "id long, p1_id string, p2_id string, c1 string, c2 string, "
                                     "location_names string, win string, split string")
    got = {r["id"]: r for r in FE.feature_matrix(df).collect()}
    assert [round(got[i]["p1_num"], 6) for i in (1, 2, 3)] == [-1.224745, 0.0, 1.224745]
    assert got[2]["p2_num"] == 0.0  # constant column scales by 1
    assert (got[1]["c1_index"], got[2]["c1_index"], got[4]["c1_index"]) == (0, 1, None)
    assert got[4]["c2_index"] is None  # NULL never seen in train for c2
    assert (got[1]["loc_index"], got[2]["loc_index"], got[4]["loc_index"]) == (0, 1, None)
    modes = {r["id"]: r for r in FE.mode_imputed_features(df).collect()}
    assert modes[2]["location_names"] == "x" and modes[4]["c2"] == "a"


def test_tuning_marks_best_trial(spark, data_dir):
    table = runs.tune_winner_model(spark, f"{data_dir}/sf0.01", max_evals=2, max_trees=4).collect()
    assert [r["trial"] for r in table] == [1, 2]
    best = [r for r in table if r["is_best"]]
    assert len(best) == 1 and best[0]["val_f1"] == max(r["val_f1"] for r in table)
    assert table[0]["learning_rate"] == pytest.approx(0.11574710322470175)


def made_up_inputs(spark, seed, n=600):
    """Made-up sets whose winners are coin flips, so that the validation loss soon stops falling."""
    rng = random.Random(seed)
    rows = [(i, str(rng.randint(1, 30)), str(rng.randint(1, 30)), rng.choice("abcde"), rng.choice("abcde"),
             rng.choice(["W1", "L1", "GF"]), rng.choice(["P1", "P2"])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, p1_id string, p2_id string, c1 string, c2 string, "
                                     "location_names string, win string")
    return df.withColumn("split", split_of_bucket(hash_bucket(F.col("id"))))
