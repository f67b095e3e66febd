"""Short codes for vectors: a codebook for each part of the vector, learnt with integer arithmetic.

Components become whole steps of 1/4096 and every vector is cut into equal parts. A part's
code is the nearest entry of its codebook, and entries move to the floored mean of their
parts, round by round. All of it is exact, so any cluster gives the same codes.

Most distances are never computed (LAESA). Every part's distances to a few fixed pivots are
taken once and stored. In each round the entries' distances to the same pivots give a lower
bound by the triangle inequality: entries are tried in the order of that bound, and trying
ends as soon as the bound exceeds the best exact distance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.llm.storage import saved

PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
STEPS = 4096
#: Components beyond this many steps count as this many, so that squared distances fit 64 bits.
MOST_STEPS = 1 << 26
#: Rounding errors of distances as floating-point numbers stay below this.
SLACK = 1e-5
#: Rows of one label are spread over so many join keys.
SPREAD = 16


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Components as whole steps, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -MOST_STEPS, MOST_STEPS).astype(np.int64)


def part_bounds(length: int) -> np.ndarray:
    """Where each part begins, with the vector's length as a last entry."""
    return np.arange(PARTS + 1) * length // PARTS


def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to each of a few others."""
    return np.stack([np.sqrt(((rows - o) ** 2).sum(axis=1).astype(np.float64)) for o in others], axis=1)


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries that lie far apart: each next one is the farthest from those before it."""
    chosen, away = [0], distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest entry (ties to the lower index), its squared distance, and how
    many exact distances that took."""
    entry_to_pivots = distances(entries, pivots)
    bound = np.zeros((len(rows), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - entry_to_pivots[None, :, p]), out=bound)
    bound = np.maximum(bound - SLACK, 0) ** 2
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(rows), np.iinfo(np.int64).max)
    code = np.zeros(len(rows), np.int64)
    left, evaluated = np.arange(len(rows)), 0
    for turn in range(len(entries)):
        entry = order[left, turn]
        still = bound[left, entry] <= best[left]
        left, entry = left[still], entry[still]
        if not len(left):
            break
        evaluated += len(left)
        exact = ((rows[left] - entries[entry]) ** 2).sum(axis=1)
        better = (exact < best[left]) | ((exact == best[left]) & (entry < code[left]))
        best[left[better]], code[left[better]] = exact[better], entry[better]
    return code, best, evaluated


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _flat_lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, np.ascontiguousarray(values).reshape(-1))


def _prepare(length: int, pivots: list[np.ndarray]):
    bounds = part_bounds(length)

    def prepare(batches):
        for batch in batches:
            steps = whole_steps(_matrix(batch.column(2), length))
            near = [distances(steps[:, a:b], p) for a, b, p in zip(bounds[:-1], bounds[1:], pivots, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _flat_lists(steps.astype(np.int32)),
                 _flat_lists(np.concatenate(near, axis=1))], names=["id", "label", "steps", "to_pivots"])
    return prepare


def _coded(batch, length: int, pivots: list[np.ndarray], codebooks: list[np.ndarray]):
    """Parts, codes and squared distances of a batch, one part after the other."""
    steps = _matrix(batch.column("steps"), length).astype(np.int64)
    near = _matrix(batch.column("to_pivots"), PARTS * len(pivots[0])).reshape(len(steps), PARTS, -1)
    bounds = part_bounds(length)
    for q in range(PARTS):
        rows = steps[:, bounds[q]:bounds[q + 1]]
        code, error, _ = nearest_entries(rows, near[:, q], codebooks[q], pivots[q])
        yield rows, code, error


def _sum_parts(length: int, pivots: list[np.ndarray], codebooks: list[np.ndarray]):
    """Per task: how many parts each entry has, and their sums. Place 0 of an entry is the count."""
    width = int(np.diff(part_bounds(length)).max()) + 1

    def sum_parts(batches):
        sums = np.zeros((PARTS, len(codebooks[0]), width), np.int64)
        for batch in batches:
            for q, (rows, code, _) in enumerate(_coded(batch, length, pivots, codebooks)):
                np.add.at(sums[q, :, 0], code, 1)
                np.add.at(sums[q, :, 1:rows.shape[1] + 1], code, rows)
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.reshape(-1)[places])],
                                         names=["place", "total"])
    return sum_parts


def _encode(length: int, pivots: list[np.ndarray], codebooks: list[np.ndarray]):
    def encode(batches):
        for batch in batches:
            parts = list(_coded(batch, length, pivots, codebooks))
            codes = np.stack([code for _, code, _ in parts], axis=1).astype(np.uint8)
            text = codes.tobytes().hex()
            error = sum(error for _, _, error in parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"),
                 pa.array([text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]), pa.array(error)],
                names=["id", "label", "code", "error"])
    return encode


def _with_label_errors(coded: DataFrame) -> DataFrame:
    """Add the error summed over all rows of a label. A label may hold most rows, so its
    rows meet the sum under several keys."""
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(
        F.col("label").alias("of_label"), "label_error",
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("of_part"))
    part = F.pmod(F.xxhash64("id", "code", "error"), F.lit(SPREAD)).cast("int")
    return coded.withColumn("part", part).join(
        totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("part") == F.col("of_part")))


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """One row per usable vector: its id, ``code`` (two hex digits a part), ``error`` (squared
    distances to the entries, in steps), ``label_error`` (the errors of all vectors with its
    label; null is a label too) and ``codebooks_sha256``.

    The codebooks start as the parts of the ``ENTRIES`` vectors with the smallest ids. Vectors
    that are null or empty, hold null or non-finite components, or differ in length from the one with
    the smallest id take no part. Repeated rows are coded each, fewer vectors than entries make
    smaller codebooks, other columns are ignored, and without usable vectors there are no rows.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    usable = source.where(F.col("v").isNotNull() & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    id_type, label_type = (source.schema[c].dataType.simpleString() for c in ("id", "label"))
    first = usable.orderBy(F.col("id").asc_nulls_last(), "v").limit(ENTRIES).collect()
    length = len(first[0]["v"]) if first else 0
    start = whole_steps(np.array([r["v"] for r in first if len(r["v"]) == length] or [[]], np.float64))
    bounds = part_bounds(length)
    codebooks = [start[:, a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    pivots = [choose_pivots(book) for book in codebooks]

    prepared = saved(usable.where((F.size("v") == length) & (F.size("v") > 0)).mapInArrow(
        _prepare(length, pivots),
        f"id {id_type}, label {label_type}, steps array<int>, to_pivots array<double>"), "vector-steps")
    width = int(np.diff(bounds).max()) + 1
    for _ in range(ROUNDS):
        sums = np.zeros((PARTS, len(start), width), dtype=object)
        for r in prepared.mapInArrow(_sum_parts(length, pivots, codebooks), "place bigint, total bigint").groupBy(
                "place").agg(F.sum("total").alias("total")).collect():  # one row a component of the codebooks
            sums.reshape(-1)[r["place"]] = r["total"]
        codebooks = [np.array([[int(s) // int(total[0]) for s in total[1:book.shape[1] + 1]] if total[0] else entry
                               for total, entry in zip(part, book, strict=True)], np.int64).reshape(book.shape)
                     for part, book in zip(sums, codebooks, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.reshape(-1)).encode()).hexdigest()
    coded = saved(prepared.mapInArrow(_encode(length, pivots, codebooks),
                                      f"id {id_type}, label {label_type}, code string, error bigint"), "vector-codes")
    return _with_label_errors(coded).select(F.col("id").alias(id_col), "code", "error", "label_error",
                                            F.lit(digest).alias("codebooks_sha256"))
