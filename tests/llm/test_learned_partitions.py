"""Recall and exact scores against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bracketlab.llm import learned_partitions
from bracketlab.llm.learned_partitions import nearest

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def brute_force(rows, queries, k):
    found = {}
    for q, v in queries:
        far = sorted((float(np.sqrt(((np.array(x, float) - np.array(v, float)) ** 2).sum())), i)
                     for i, x in rows if i != q)
        found[q] = far[:k]
    return found


def test_recall_and_scores_on_clusters(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 1, (40, 16))
    x = (centres[rng.integers(0, 40, 9000)] + rng.normal(0, 0.3, (9000, 16))).astype(np.float32)
    x[5000:6500] = x[5000]  # one vector many times
    rows = list(enumerate(x.tolist()))
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(6)
    queries = [r for r in rows if r[0] % 100 == 0]
    want = brute_force(rows, queries, 10)
    got = {}
    for r in nearest(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == set(want) and all(len(v) == 10 and v == sorted(v) for v in got.values())
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in want[q]}) / 10 for q in want]) > 0.9
    assert [i for _, i in got[5000]] == list(range(5001, 5011))
    for q, found in got.items():
        for score, i in found:
            assert abs(score - np.sqrt(((x[i].astype(float) - x[q].astype(float)) ** 2).sum())) < 1e-12


def test_unusable_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]),
            (5, [nan, 1.0]), (6, [1.0, None]), (7, [inf, 0.0]), (8, [1.0]), (None, [1.0, 0.0]), (9, [4.0, 4.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = [tuple(r) for r in nearest(df, df.where("vec_id IN (0, 2, 3)")).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 9, 5.0),
                   (2, 1, 1, 0.0), (2, 2, 0, 1.0), (2, 3, 9, 18 ** 0.5)]
    assert nearest(df.limit(0), df).collect() == []


def test_blocks_grow_with_the_rows_and_not_with_the_batches():
    """Two hundred batches of ten vectors fill one block, and a query passes on k rows, not k a block."""
    x = np.random.default_rng(2).normal(0, 1, (2000, 4))
    batches = [pa.RecordBatch.from_arrays([pa.array(range(a, a + 10)), pa.array(x[a:a + 10].tolist())], names=["id", "v"])
               for a in range(0, 2000, 10)]
    router = learned_partitions.fit_router(x[:50])
    [block] = learned_partitions._router_blocks(router, 1)(batches)
    asked = next(learned_partitions._router_blocks(router, 1)(batches[:1]))
    both = pa.RecordBatch.from_arrays([pa.concat_arrays([c, c]) for c in (*asked.columns[2:], *block.columns[2:])],
                                      names=["q_ids", "q", "ids", "vectors"])
    [found] = learned_partitions._compare(3)([both])
    want = brute_force(list(enumerate(x.tolist())), list(enumerate(x[:10].tolist())), 3)
    got = {}
    for r in found.to_pylist():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert {q: [i for _, i in v] for q, v in got.items()} == {q: [i for _, i in v] for q, v in want.items()}


def test_repeated_ids_and_ties_in_one_block():
    """Made-up vectors on a small grid, so that distances tie often; every id stands there up to three times."""
    rng = np.random.default_rng(3)
    ids, x = rng.integers(0, 300, 900), rng.integers(0, 3, (900, 3)).astype(float)
    search = learned_partitions._Search(np.arange(20).tobytes(), x[:20].tobytes(), 5)
    for a in (0, 300, 600):
        search.add(ids[a:a + 300], x[a:a + 300])
    got = {}
    for r in search.rows().to_pylist():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    for q in range(20):
        nearest_of = {}
        for i, v in zip(ids.tolist(), x, strict=True):
            if i != q:
                nearest_of[i] = min(nearest_of.get(i, np.inf), float(np.sqrt(((v - x[q]) ** 2).sum())))
        assert got[q] == sorted((far, i) for i, far in nearest_of.items())[:5]
