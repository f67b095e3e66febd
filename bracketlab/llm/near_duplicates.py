"""Near-duplicate documents: banded MinHash candidates, odd-sketch screening, exact check.

Every document becomes its set of distinct five-word shingles (A-Z in lower case).

1. Documents with equal sets form one class, so copies never meet each other in pairs.
2. ``BANDS`` keys of ``ROWS`` MinHash values each put similar classes into common
   buckets; two sets with similarity 0.75 share none with a chance of about 5 in a million.
3. An odd sketch folds all MinHash samples into a bitmap by parity. The population count
   of two sketches' XOR estimates a high similarity precisely; pairs that it puts clearly
   below the threshold are not looked at further.
4. The remaining pairs are confirmed on the full shingle sets.

Pairs are formed in rounds. In the first rounds the members of a bucket are compared with one
pivot only, so a large group of mutual near copies is joined by a few links a member. Texts on one
template that stay just below the threshold would still meet in all pairs at the end. The last
round avoids that by what it knows of the first pivot: two sets of which not both are linked to it
can hardly be linked to each other unless they share shingles that the pivot lacks, and the rarest
of those are enough to find them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.llm import words
from bracketlab.llm.graph import components
from bracketlab.llm.storage import saved

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
SAMPLES, SKETCH_LONGS = 512, 32
#: Estimates that lie this far below the threshold are rejected: about five standard deviations, so
#: that fewer pairs at the threshold are lost here than by the bands.
MARGIN = 0.11
#: Rounds with pivots go on while each leaves at most this share of the open components.
WORTH_A_ROUND, MOST_PIVOT_ROUNDS = 0.9, 8
#: Pairs are looked for by shingles with at most so many holders, or a tenth of their group.
FEW = 20

_FACTORS = np.random.default_rng(7).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = np.random.default_rng(8).integers(1, 2**64, SAMPLES, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where
    each text's begin. Fewer than five words count as one shingle."""
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets)
    hashes = words.hash_words(data, starts, ends)
    runs = words.hash_runs(hashes, SHINGLE_WORDS)
    counts = np.diff(first)
    sets = []
    for a, n in zip(first[:-1].tolist(), counts.tolist(), strict=True):
        if n >= SHINGLE_WORDS:
            sets.append(words.distinct(runs[a:a + n - SHINGLE_WORDS + 1]))
        elif n:
            sets.append(words.hash_runs(hashes[a:a + n] + np.uint64(n), n))
        else:
            sets.append(np.zeros(0, np.uint64))
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), bounds


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash samples (one row a text), as 64-bit integers."""
    bits = SKETCH_LONGS * 64
    places = words.mix(samples + _SALTS) % np.uint64(bits)
    places = places.astype(np.int64) + np.arange(len(samples))[:, None] * bits
    odd = np.bincount(places.ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, bits), axis=1).view(np.int64)


def differing_bits(similarity: float) -> int:
    """XOR population count to expect of two odd sketches at a similarity."""
    bits = SKETCH_LONGS * 64
    return round(bits / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / bits)))


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width,
                                    np.ascontiguousarray(values).reshape(-1).view(np.int64))


def _sketch(batches):
    for batch in batches:
        for at, data, offsets in words.blocks(batch.column(1)):
            sets, bounds = shingle_sets(data, offsets)
            n = np.diff(bounds)
            full = n > 0
            print_a, print_b = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            samples = np.zeros((len(n), SAMPLES), np.uint64)
            if full.any():
                heads = bounds[:-1][full]
                print_a[full] = np.add.reduceat(words.mix(sets + _SALTS[0]), heads)
                print_b[full] = np.add.reduceat(words.mix(sets + _SALTS[1]), heads)
                for i, factor in enumerate(_FACTORS):
                    samples[full, i] = np.minimum.reduceat(sets * factor, heads)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(n), BANDS))
            for row in range(ROWS):
                keys = words.mix(keys * _SALTS[row] + samples[:, row:BANDS * ROWS:ROWS])
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[at:at + len(n)], pa.array(n), pa.array(print_a.view(np.int64)),
                pa.array(print_b.view(np.int64)), _lists(odd_sketches(samples)), _lists(keys)],
                names=["id", "n_shingles", "print_a", "print_b", "sketch", "bands"])


def _sets(batches):
    for batch in batches:
        for at, data, offsets in words.blocks(batch.column(1)):
            sets, bounds = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[at:at + len(offsets) - 1],
                pa.ListArray.from_arrays(bounds.astype(np.int32), sets.view(np.int64))], names=["id", "shingles"])


def _similar(a: str, b: str):
    """Could two sketched sets reach the threshold? By their sizes and their sketches."""
    bits = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                for i in range(1, SKETCH_LONGS)),
               F.bit_count(F.col(f"{a}.sketch")[0].bitwiseXOR(F.col(f"{b}.sketch")[0])))
    small, large = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return (small * 100 >= large * PERCENT) & (bits <= differing_bits(PERCENT / 100 - MARGIN))


def _central_pivots(members: DataFrame) -> DataFrame:
    """For each bucket the member that meets most others in all its buckets: the middle of its group."""
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    met = members.join(sizes, "band").groupBy("id").agg(F.sum("size").alias("met"))
    best = F.max_by("id", F.struct("met", F.xxhash64("id")))
    return members.join(met, "id").groupBy("band").agg(best.alias("m"))


def _open_pairs(placed: DataFrame, pivots: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) within a bucket that lie in different components and may be linked.

    Let the centre be the pivot's set with all shingles that many of its group hold, and
    ``inside`` a set's overlap with it. A link between x and y needs an overlap of
    3/7 (|x| + |y|), of which the centre holds the smaller ``inside`` at most. So x must share at
    least 3/4 |x| - ``inside`` shingles outside the centre, and sharing none is possible only if
    each size is at most the other's ``reach``, 7/3 ``inside`` - size.
    """
    groups = placed.join(pivots, "band").select("m", "id", "root").distinct()
    heads = groups.where("id = m").select("m", F.col("root").alias("m_root")).distinct()
    middle = sets.groupBy(F.col("id").alias("m")).agg(F.min("shingles").alias("middle"))
    outside = saved(groups.join(sets, "id").join(middle, "m").select(
        "m", "id", "root", F.monotonically_increasing_id().alias("row"), F.size("shingles").alias("n"),
        F.array_except("shingles", "middle").alias("outside")), "pivot-groups")
    totals = outside.groupBy("m").agg(F.count("*").alias("members"), F.min("n").alias("least")).join(heads, "m")
    tokens = outside.select("m", "row", "root", F.explode("outside").alias("token"))
    holders = tokens.groupBy("m", "token").agg(F.count("*").alias("holders"), F.min("root").alias("low"),
                                               F.max("root").alias("high"))
    ranked = tokens.join(holders, ["m", "token"]).join(totals, "m").where(F.col("holders") <= F.greatest(F.lit(FEW), F.col("members") / 10)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("holders", "token", "low", "high"))).alias("ranked"))
    ranked = F.coalesce("ranked", F.array().cast(ranked.schema["ranked"].dataType)), ranked
    inside = F.col("n") - F.size("ranked")
    members = saved(outside.drop("outside").join(ranked[1], "row", "left").withColumn("ranked", ranked[0]).join(totals, "m")
                    .withColumns({"reach": F.floor(inside * 7 / 3 - F.col("n")),
                                  "needed": F.greatest(F.lit(1), F.ceil(F.col("n") * PERCENT / 100 - inside))}),
                    "group-members")

    # Sets with k shingles outside that share some of them share one of the rarest k - needed + 1.
    first = F.greatest(F.lit(0), F.size("ranked") - F.col("needed") + 1).cast("int")
    rare = members.select("m", "id", "root", F.inline(F.slice("ranked", F.lit(1), first))).where("low < high")
    sharing = rare.alias("x").join(rare.alias("y"), ["m", "token"]).where("x.root < y.root")
    # Whoever is linked to the pivot is in its component, so one of two components is another.
    x, y = members.where("root != m_root AND reach >= least").alias("x"), members.alias("y")
    sized = x.join(y, "m").where("x.root != y.root AND y.n <= x.reach AND x.n <= y.reach")
    both = [F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")]
    return sharing.select(*both).union(sized.select(*both))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * PERCENT)
            .select("a", "b").distinct())


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (that is its own id).

    Two documents are linked if their shingle sets have at least 75 % in common. A null
    or blank text has an empty set and no link. Rows that share an id are one document to
    the graph, linked through any of their texts. A row without an id is never linked: its
    component is null and it is kept. Other columns are ignored; no rows give no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketched = saved(source.mapInArrow(
        _sketch, f"id {id_type}, n_shingles bigint, print_a bigint, print_b bigint, "
                 "sketch array<bigint>, bands array<bigint>"), "sketches")
    prints = ["print_a", "print_b"]
    filled = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    classes = filled.groupBy(*prints).agg(F.min("id").alias("a"))

    keyed = saved(filled.select(*prints, "id", "n_shingles", "sketch", "bands")
                  .join(classes, prints).where("id = a").drop(*prints, "a"), "classes")
    banded = keyed.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = saved(banded.join(shared.select("band"), "band").distinct(), "buckets")
    sketches = saved(keyed.join(members.select("id").distinct(), "id", "left_semi").distinct(),
                     "bucket-sketches")
    sets = saved(source.join(sketches.select("id").distinct(), "id", "left_semi")
                 .mapInArrow(_sets, f"id {id_type}, shingles array<bigint>"), "bucket-sets")

    def screened(pairs: DataFrame) -> DataFrame:
        x, y = sketches.alias("x"), sketches.alias("y")
        return (pairs.distinct().join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
                .where(_similar("x", "y")).select("a", "b").distinct())

    # An id with several texts ties their classes together.
    links = (filled.select("id", *prints).join(classes, prints).groupBy("id")
             .agg(F.max("a").alias("a"), F.min("a").alias("b")).where("a != b").select("a", "b"))
    placed, central = members.withColumn("root", F.col("id")), saved(_central_pivots(members), "pivots")
    before = None
    for turn in range(MOST_PIVOT_ROUNDS):
        pivots = central if turn == 0 else placed.groupBy("band").agg(
            F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("m"))
        heads = placed.select("band", F.col("id").alias("m"), F.col("root").alias("m_root"))
        pairs = (placed.join(pivots.join(heads, ["band", "m"]), "band").where("root != m_root")
                 .select(F.greatest("id", "m").alias("a"), F.least("id", "m").alias("b")))
        roots = saved(components(links.union(_confirmed(screened(pairs), sets))), "roots")
        links = roots.select(F.col("id").alias("a"), F.col("root").alias("b"))
        placed = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        placed = saved(placed.join(mixed.select("band"), "band"), "open-buckets")
        left = placed.select("root").distinct().count()
        if before is not None and left > WORTH_A_ROUND * before:
            break
        before = left
    roots = components(links.union(_confirmed(screened(_open_pairs(placed, central, sets)), sets)))

    placed = classes.join(roots.withColumnRenamed("id", "a"), "a", "left").select(
        *prints, F.coalesce("root", "a").alias("component"))
    component = F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component", "id"))
    return sketched.select("id", "n_shingles", *prints).join(placed, prints, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
