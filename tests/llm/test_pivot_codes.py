"""Vector codes against plain integer k-means."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from bracketlab.llm import pivot_codes as P

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, code string"


def plain_codes(rows):
    """(id -> (code, error)), codebooks' digest and each label's error, computed one by one."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows)
    width = len(kept[0][1]) // 8
    parts = [[v[q * width:(q + 1) * width] for _, v, _ in kept] for q in range(8)]
    codes, errors, digest = [""] * len(kept), [0] * len(kept), []
    for part in parts:
        book = [list(p) for p in part[:16]]
        for turn in range(7):
            best = [min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book)) for p in part]
            if turn == 6:
                break
            for k in range(len(book)):
                own = [p for p, (_, c) in zip(part, best) if c == k]
                if own:
                    book[k] = [sum(x) // len(own) for x in zip(*own)]
        for i, (error, k) in enumerate(best):
            codes[i] += f"{k:02x}"
            errors[i] += error
        digest += [str(x) for e in book for x in e]
    of_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        of_label[label] += error
    return ({(i, c, e, of_label[label]) for (i, _, label), c, e in zip(kept, codes, errors)},
            hashlib.sha256(",".join(digest).encode()).hexdigest())


def make_rows(n, length=32):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, length))
    vectors = (centres[rng.integers(0, 9, n)] + rng.normal(size=(n, length)) / 4).astype(np.float32)
    vectors[-1] = vectors[n // 2]
    return [(i * 3, v.tolist(), [None, 1, 1, 1, 2][i % 5]) for i, v in enumerate(vectors)]


def encode(spark, rows):
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    return P.encode_vectors(frame).collect()


def test_codes_equal_plain_kmeans(spark):
    rows = make_rows(300)
    odd = [(1, None, 1), (2, [None] * 32, 1), (4, [float("nan")] * 32, 1), (5, [float("inf")] * 32, 2),
           (2000, [1.0], 2)]
    found = encode(spark, rows + odd)
    expected, digest = plain_codes(rows)
    assert {(r.vec_id, r.code, r.error, r.label_error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_few_repeated_and_no_vectors(spark):
    rows = make_rows(3)
    found = encode(spark, rows + rows[:1])
    assert len(found) == 4 and sum(r.vec_id == 0 for r in found) == 2
    assert encode(spark, []) == []
    assert encode(spark, [(1, None, None)]) == []


def test_bounds_save_distances():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (16, 8))
    rows = centres[rng.integers(0, 16, 2000)] + rng.integers(-300, 300, (2000, 8))
    pivots = P.choose_pivots(centres)
    code, error, evaluated = P.nearest_entries(rows, P.distances(rows, pivots), centres, pivots)
    exact = ((rows[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (code == exact.argmin(axis=1)).all() and (error == exact.min(axis=1)).all()
    assert evaluated < 0.5 * exact.size
