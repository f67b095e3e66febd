"""Helpers for the training-data jobs: small tables of documents built by a test."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) rows, with a column that operators ignore."""
    def make(rows):
        return spark.createDataFrame([(i, t, "extra") for i, t in rows],
                                     "doc_id bigint, text string, id string").repartition(3)
    return make


@pytest.fixture
def prose():
    """Made-up text of n words from a fixed vocabulary of the given size."""
    rng = random.Random(5)

    def make(n, vocabulary=3000):
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
    return make
