"""Language identification by accuracy on documents that were held out."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketlab.llm import language_id as L

SYLLABLES = {"aa": "ka ki ko ta to ri ra", "bb": "sch ein und ach ung ver", "cc": "eau oui que les ère ique"}


@pytest.fixture(scope="module")
def texts():
    """Invented languages: words of syllables that each language has to itself, mostly."""
    rng = random.Random(2)

    def make(lang, n):
        own = SYLLABLES[lang].split() * 3 + ["an", "re"]
        return " ".join("".join(rng.choices(own, k=rng.randint(1, 4))) for _ in range(n))
    return [(i, make(lang, 3 + i % 60), lang) for i, lang in enumerate(random.Random(1).choices(list(SYLLABLES), k=600))]


def test_held_out_accuracy_and_odd_rows(spark, texts):
    odd = [(9000, None, "aa"), (9001, "", "aa"), (9002, "12 !?", None), (9003, "kakito rita", None),
           (9003, "KAKITO rita", None), (None, "ein und", "bb"), (9005, "ka ki " * 300_000, None)]
    docs = spark.createDataFrame([(*r, "x") for r in texts + odd],
                                 "doc_id bigint, text string, lang string, answer string").repartition(4)
    found = L.identify_languages(docs, F.col("doc_id") % 3 == 1).collect()
    assert len(found) == len(texts) + len(odd)
    truth = {i: lang for i, _, lang in texts}
    judged = [r.lang_pred == truth[r.doc_id] for r in found if r.doc_id in truth and r.held_out]
    assert np.mean(judged) > 0.97 and len(judged) == 200
    assert all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r for r in found}
    assert all((by_id[i].lang_pred, by_id[i].score) == ("und", 0.0) for i in (9000, 9001, 9002))
    assert {(r.lang_pred, r.score) for r in found if r.doc_id == 9003} == {("aa", by_id[9003].score)}
    assert by_id[9005].lang_pred == "aa"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka", None)], "doc_id bigint, text string, lang string")
    assert [tuple(r) for r in L.identify_languages(docs, F.lit(False)).collect()] == [(1, False, "und", 0.0)]
    assert L.identify_languages(docs.where("doc_id = 2"), F.lit(False)).collect() == []


def test_penalty_leaves_weights_at_zero_and_temperature_calibrates():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    rows = [(np.array([y, 2 + int(rng.integers(0, 200))]), np.array([1.0, 0.05])) for y in labels]
    weights, _ = L.train(rows, labels, 2, 202)
    assert weights[0, 0] > 0.3 > -0.3 > weights[0, 1] and (weights[2:] == 0).mean() > 0.9
    scores = rng.normal(size=(4000, 3))
    drawn = np.array([rng.choice(3, p=p) for p in L._softmax(scores)])
    assert abs(L.temperature(5 * scores, drawn) - 5) < 0.6
