"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from bracketlab.llm import term_tries as T
from bracketlab.llm import words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k=10):
    vectors = [(i, Counter(terms(t))) for i, t in docs]
    vectors = [(i, c, sum(c.values())) for i, c in vectors if c]
    n_docs, total = len(vectors), sum(n for _, _, n in vectors)
    df = Counter(t for _, c, _ in vectors for t in c)
    out = set()
    for item, text in items:
        scored = []
        for doc, c, n in vectors:
            m = 25 + 75 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture
def rank(spark):
    def run(docs, items):
        docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, rank int")
        items = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, score int")
        return [tuple(r) for r in T.best_documents(docs.repartition(2), items).collect()]
    return run


def test_ranks_as_scoring_everything(rank, prose, monkeypatch):
    docs = [(i, prose(5 + i % 90, 400)) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(90)]  # copies, which tie
    docs += [(5000, None), (5001, ""), (5002, "-- !"), (5003, "W1 é-É w2,W2")]
    items = [(1, prose(30, 400)), (2, docs[3][1]), (3, "w5 w5 W5 nowhere"), (4, None), (5, "é É"), (6, "..."),
             (7, "nowhere"), (8, docs[3][1])]
    found = rank(docs, items)
    assert set(found) == plain_ranking(docs, items) and len(found) == len(set(found))


def test_long_texts_are_read_in_slices(rank, prose, monkeypatch):
    docs = [(1, prose(4000, 50)), (2, prose(20, 50)), (3, "x" * 70_000 + " w1")]
    items = [(1, "w1 w2 w3"), (2, "x" * 70_000)]
    expected = plain_ranking(docs, items)
    monkeypatch.setattr(words, "BLOCK_BYTES", 2000)
    import pyarrow as pa
    slices = [(at, len(h)) for at, h, _ in T.term_slices(pa.array([t for _, t in docs]))]
    assert sum(n for at, n in slices if at == 0) == 4000 or len(slices) > 3
    assert set(rank(docs, items)) == expected


def test_queries_in_several_blocks(rank, prose, monkeypatch):
    monkeypatch.setattr(T, "BLOCK_QUERIES", 2)
    docs, items = [(i, prose(30, 80)) for i in range(40)], [(i, prose(6, 80)) for i in range(5)]
    assert set(rank(docs, items)) == plain_ranking(docs, items)


def test_no_documents_or_items(rank):
    assert rank([], [(1, "a")]) == [] and rank([(1, "a")], []) == [] and rank([(1, "-")], [(1, "a")]) == []


def test_branches_are_skipped(prose):
    import numpy as np
    vectors = [sorted({g * 50 + int(w[1:]) for w in prose(12, 50).split()}) for g in range(8) for _ in range(60)]
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in vectors])])
    trie = T.Trie(np.concatenate(vectors), np.ones(bounds[-1], np.int64), bounds, np.full(len(vectors), 100), 400)
    weights = np.zeros(400, np.int64)
    weights[50:60] = 1
    walk = trie.search(weights, (trie.highest @ weights).tolist(), 1)
    seen = sum(len(places) for places, _ in iter_with(walk, 1))
    assert 60 <= seen < len(vectors) / 2


def iter_with(walk, least):
    step = next(walk, None)
    while step is not None:
        yield step
        try:
            step = walk.send(least)
        except StopIteration:
            return
