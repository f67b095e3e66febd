"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal size that
split few neighbours. A small neural network learns which part a vector's neighbours lie
in. It then places every vector of the table into its most probable part, and sends each
query to several probable parts, where all vectors are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors on which the parts and the network are fitted, about. All vectors are indexed.
SAMPLE = 6000
PARTS = 32
#: Part of the sample's neighbours that the searched parts must hold, measured on vectors held out of training.
RECALL = 0.95
HELD_OUT = 5  # every fifth
LEAST_PART = 100
NEIGHBOURS = 10
HIDDEN = 128
#: Vectors of a part are dealt out over so many groups of blocks, so that a crowded part is searched by many tasks.
SPREAD = 8
#: Bytes of vectors in a full block. Two blocks are compared at a time, by one matrix product.
BLOCK_BYTES = 1 << 20


@dataclass
class Router:
    """The fitted network (one hidden layer, then a score for each part) and how many parts to search."""

    layers: list[np.ndarray]
    probes: int = 1

    def scores(self, x: np.ndarray) -> np.ndarray:
        shift, scale, w1, b1, w2, b2 = self.layers
        return np.maximum((x - shift) / scale @ w1 + b1, 0) @ w2 + b2


def neighbour_graph(x: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """The k nearest others of every row."""
    norms, k = (x**2).sum(axis=1), min(k, len(x) - 1)
    found = np.empty((len(x), k), np.int64)
    for a in range(0, len(x), 1000):
        far = norms - 2 * x[a:a + 1000] @ x.T
        far[np.arange(len(far)), np.arange(a, a + len(far))] = np.inf
        found[a:a + 1000] = np.argpartition(far, k - 1, axis=1)[:, :k] if k else found[a:a + 1000]
    return found


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 8) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) with at most a tenth more rows than the mean.

    Halving along the direction of largest spread gives a first cut; then rows move to the
    part that holds most of their neighbours, where there is room.
    """
    part = np.zeros(len(x), np.int64)
    size = 1
    while size < parts:
        for p in range(size):
            rows = np.flatnonzero(part == p)
            centred = x[rows] - x[rows].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[rows[np.argsort(centred @ axis, kind="stable")[len(rows) // 2:]]] += size
        size *= 2
    room = np.full(parts, int(1.1 * len(x) / parts) + 1) - np.bincount(part, minlength=parts)
    linked: list[list[int]] = [list(g) for g in graph.tolist()]
    for i, row in enumerate(graph.tolist()):
        for j in row:
            linked[j].append(i)
    rng = np.random.default_rng(0)
    for _ in range(sweeps):
        for i in rng.permutation(len(x)).tolist():
            votes = np.bincount(part[linked[i]], minlength=parts)
            best = int(np.argmax(np.where(room > 0, votes, -1)))
            if votes[best] > votes[part[i]]:
                room[part[i]] += 1
                room[best] -= 1
                part[i] = best
    return part


def fit_router(x: np.ndarray, parts: int = PARTS, recall: float = RECALL, epochs: int = 15) -> Router:
    """Partition the sample's neighbour graph and train the network on where neighbours lie.

    Clustered vectors need few parts for a given recall; vectors without structure need most.
    """
    while parts > 1 and len(x) < parts * LEAST_PART:
        parts //= 2
    shift, scale = (x.mean(axis=0), x.std() + 1e-12) if len(x) else (np.zeros(x.shape[1]), 1.0)
    rng = np.random.default_rng(1)
    w = [rng.normal(0, (2 / a) ** 0.5, (a, b)) for a, b in ((max(1, x.shape[1]), HIDDEN), (HIDDEN, parts))]
    layers = [w[0], np.zeros(HIDDEN), w[1] * 0.1, np.zeros(parts)]
    if parts > 1:
        graph = neighbour_graph(x)
        part = balanced_parts(x, graph, parts)
        target = np.eye(parts)[part[np.column_stack([np.arange(len(x)), graph])]].mean(axis=1)
        inputs = (x - shift) / scale
        means, squares = ([np.zeros_like(v) for v in layers] for _ in range(2))
        step = 0
        held_out = np.arange(0, len(x), HELD_OUT)
        trained = np.setdiff1d(np.arange(len(x)), held_out)
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(trained), max(1, len(trained) // 128)):
                step += 1
                hidden = np.maximum(inputs[rows] @ layers[0] + layers[1], 0)
                out = hidden @ layers[2] + layers[3]
                p = np.exp(out - out.max(axis=1, keepdims=True))
                back = (p / p.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
                inner = (back @ layers[2].T) * (hidden > 0)
                for v, m, s, g in zip(layers, means, squares, [inputs[rows].T @ inner, inner.sum(axis=0),
                                                               hidden.T @ back, back.sum(axis=0)], strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    router = Router([shift, np.asarray(scale), *layers])
    if parts > 1:
        scores = router.scores(x)
        order = np.argsort(np.argsort(-scores[held_out], axis=1, kind="stable"), axis=1)
        turn = np.take_along_axis(order, np.argmax(scores, axis=1)[graph[held_out]], axis=1)
        router.probes = int(np.sort(turn, axis=None)[int(recall * (turn.size - 1))]) + 1
    return router


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows; ``flatten`` leaves out what is not part of the slice."""
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _router_blocks(router: Router, probes: int):
    """Pack the rows of every part into blocks: part, spread, ids, vectors. Only a task's last
    block of a part is not full, so the number of blocks grows with the rows and not with the batches."""
    def block(part: int, ids: list, vectors: list) -> pa.RecordBatch:
        ids, x = np.concatenate(ids), np.concatenate(vectors)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([int(ids[0]) % SPREAD], pa.int32()),
             pa.array([ids.astype("<i8").tobytes()]), pa.array([x.astype("<f8").tobytes()])],
            names=["part", "spread", "ids", "vectors"])

    def pack(batches):
        waiting: dict[int, tuple[list, list]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, x = batch.column(0).to_numpy(), _matrix(batch.column(1))
            most = max(1, BLOCK_BYTES // (8 * x.shape[1]))
            scores = router.scores(x.astype(np.float64))
            chosen = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
            for part in range(scores.shape[1]):
                rows = np.flatnonzero((chosen == part).any(axis=1))
                while len(rows):
                    held = waiting.setdefault(part, ([], []))
                    room = most - sum(map(len, held[0]))
                    held[0].append(ids[rows[:room]])
                    held[1].append(x[rows[:room]])
                    if len(rows) >= room:
                        yield block(part, *waiting.pop(part))
                    rows = rows[room:]
        for part, held in waiting.items():
            yield block(part, *held)
    return pack


def _closest(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k nearest of every query among rows of query's place, id and distance, nearest first.
    A repeated id counts once, with its nearest vector."""
    place, ids, far = (column[np.lexsort((found[1], found[2], found[0]))] for column in found)
    by_id = np.lexsort((ids, place))
    again = (np.diff(place[by_id]) == 0) & (np.diff(ids[by_id]) == 0)
    first = np.ones(len(ids), bool)
    first[by_id[1:][again]] = False
    place, ids, far = place[first], ids[first], far[first]
    near = np.arange(len(place)) - np.searchsorted(place, place) < k
    return [place[near], ids[near], far[near]]


class _Search:
    """The nearest vectors found so far for a block of queries."""

    def __init__(self, ids: bytes, vectors: bytes, k: int):
        self.key, self.k = ids, k
        self.ids = np.frombuffer(ids, "<i8")
        self.q = np.frombuffer(vectors, "<f8").reshape(len(self.ids), -1)
        self.norms = (self.q**2).sum(axis=1)
        self.found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        self.limit = np.full(len(self.ids), np.inf)

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Compare all queries with a block. The product gives squared distances up to rounding, so
        what lies within it of the last place counts as well, and distances are then taken exactly."""
        norms = (x**2).sum(axis=1)
        far = norms - 2 * (self.q @ x.T) + self.norms[:, None]
        bound = self.limit**2
        # So many rows hold k different ids besides the query's own.
        enough = (self.k + 1) * int(np.unique(ids, return_counts=True)[1].max())
        if np.isinf(bound).any() and enough < len(ids):
            bound = np.fmin(bound, np.partition(far, enough - 1, axis=1)[:, enough - 1])
        near = ~(far > (bound + 1e-11 * (self.norms + norms.max()))[:, None])
        found = [self.found]
        for part in np.array_split(np.arange(len(self.q)), 1 + np.count_nonzero(near) // 16384):
            place, row = np.nonzero(near[part])
            place = place + part[0] if len(part) else place
            other = ids[row] != self.ids[place]
            place, row = place[other], row[other]
            found.append(_closest([place, ids[row], np.sqrt(((x[row] - self.q[place]) ** 2).sum(axis=1))], self.k))
        self.found = _closest([np.concatenate(c) for c in zip(*found, strict=True)], self.k)
        full = np.bincount(self.found[0], minlength=len(self.q)) == self.k
        last = np.searchsorted(self.found[0], np.flatnonzero(full), side="right") - 1
        self.limit[full] = self.found[2][last]

    def rows(self) -> pa.RecordBatch:
        place, ids, far = self.found
        return pa.RecordBatch.from_arrays([pa.array(self.ids[place]), pa.array(ids), pa.array(far)],
                                          names=["query_id", "vec_id", "score"])


def _compare(k: int):
    """Search joined blocks. Those of one block of queries follow each other, so that only its
    ``k`` nearest of all of them are passed on."""
    def compare(batches):
        search = None
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, ids, x = (column[row].as_py() for column in batch.columns)
                if search is None or search.key != q_ids:
                    if search:
                        yield search.rows()
                    search = _Search(q_ids, q, k)
                ids = np.frombuffer(ids, "<i8")
                search.add(ids, np.frombuffer(x, "<f8").reshape(len(ids), -1))
        if search:
            yield search.rows()
    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", parts: int = PARTS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance of the original vectors in double precision; ties
    go to the smaller id. A query's own id is no candidate. Vectors that are null or zero,
    hold null or non-finite components or have another length than most, and rows without
    an id, take no part. Repeated ids count once, as queries with their smallest vector.
    Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        return (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) &
                                                          (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)))

    rows = usable(vectors)
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    width, total = lengths[0] if lengths else (1, 0)
    rows = rows.where(F.size("v") == width)
    part = int(min(1.0, SAMPLE / max(1, total)) * (1 << 20)) + 1
    sample = rows.where(F.pmod(F.xxhash64("v"), F.lit(1 << 20)) < part).select("v").distinct().toArrow()["v"]
    sample = _matrix(pa.concat_arrays(sample.chunks)) if len(sample) else np.zeros((0, width))
    router = fit_router(sample, parts, recall)

    schema = "part int, spread int, ids binary, vectors binary"
    indexed = rows.mapInArrow(_router_blocks(router, 1), schema)
    asked = usable(queries).where(F.size("v") == width).groupBy("id").agg(F.min("v").alias("v"))
    asked = asked.mapInArrow(_router_blocks(router, router.probes), schema).select(
        "part", F.col("ids").alias("q_ids"), F.col("vectors").alias("q"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    found = (asked.join(indexed, ["part", "spread"]).select("q_ids", "q", "ids", "vectors")
             .mapInArrow(_compare(k), "query_id bigint, vec_id bigint, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
