"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is cut into cells of about equal row counts; a row's cells are the
coordinates of a point, and the Hilbert curve puts the points into one order in which
neighbours are alike in every dimension. Even runs of that order become the shards, so
the column statistics of their files let a reader skip most of them, whichever dimension
it filters on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bracketlab.llm.storage import saved

BITS = 4
DIMENSIONS = ("lang", "source", "n_chars")


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a point with ``bits`` bits a coordinate.

    From the highest bit down, the corner of the cube that holds the point is turned into
    the curve's local frame (a reflection ``e`` and a rotation ``d``), which gives the next
    digit and the frame within that corner.
    """
    n = len(cells)
    gray = [i ^ i >> 1 for i in range(2**n)]
    digit = [gray.index(i) for i in range(2**n)]
    entry = [gray[2 * ((w - 1) // 2)] if w else 0 for w in range(2**n)]
    ones = [((i + 1) & -(i + 1)).bit_length() - 1 for i in range(2**n)]
    turn = [(ones[w - 1] if w % 2 == 0 else ones[w]) % n if w else 0 for w in range(2**n)]
    digits, entries, turns = (F.array(*map(F.lit, t)) for t in (digit, entry, turn))
    mask = 2**n - 1

    def let(value: Column, then) -> Column:
        return F.transform(F.array(value), then)[0]

    def rotate(value: Column, left: Column) -> Column:
        """Rotation by ``left`` of n bits, with multiplication since the distance is a column."""
        up = F.element_at(F.array(*[F.lit(2**k) for k in range(n + 1)]), left + 1)
        return (value * up).bitwiseAND(F.lit(mask)).bitwiseOR(F.floor(value * up / 2**n).cast("int"))

    coordinates = F.array(*[c.cast("int") for c in cells])

    def step(frame: Column, bit: Column) -> Column:
        power = F.element_at(F.array(*[F.lit(2**k) for k in range(bits)]), bit + 1)
        corner = sum((F.floor(coordinates[j] / power).cast("int") % 2 * 2**j for j in range(1, n)),
                     F.floor(coordinates[0] / power).cast("int") % 2)
        back = (n - (frame["d"] + 1) % n) % n
        local = let(corner.bitwiseXOR(frame["e"]), lambda v: rotate(v, back))
        return let(F.element_at(digits, local + 1), lambda w: F.struct(
            (frame["h"] * 2**n + w).cast("bigint").alias("h"),
            frame["e"].bitwiseXOR(let(F.element_at(entries, w + 1), lambda v: rotate(v, (frame["d"] + 1) % n)))
            .cast("int").alias("e"),
            ((frame["d"] + F.element_at(turns, w + 1) + 1) % n).cast("int").alias("d")))

    start = F.struct(F.lit(0).cast("bigint").alias("h"), F.lit(0).alias("e"), F.lit(0).alias("d"))
    return F.aggregate(F.array(*[F.lit(b) for b in reversed(range(bits))]), start, step, lambda frame: frame["h"])


def _number(df: DataFrame, name: str) -> Column:
    """A dimension as a number in the same order: strings by their first six bytes."""
    if isinstance(df.schema[name].dataType, T.StringType):
        head = F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), 1, 6)), 12, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def shard_documents(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` (text bytes plus one), ``text_crc32``, ``curve``
    (position on the Hilbert curve), ``shard`` and ``slot`` (its place there, from 0).

    Shards differ by one row at most. Rows with equal positions lie in the order of id and
    checksum. Null dimensions fall into the first cell, null ids come first, a null text
    counts as empty, and repeated rows each take a slot. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        *[_number(docs, name).alias(f"x{i}") for i, name in enumerate(dimensions)])
    steps = [k / 2**bits for k in range(1, 2**bits)]
    cuts = rows.agg(*[F.percentile_approx(f"x{i}", steps, 10000) for i in range(len(dimensions))]).first()
    cells = [sum((F.coalesce(F.col(f"x{i}") > c, F.lit(False)).cast("int") for c in points or []), F.lit(0))
             for i, points in enumerate(cuts)]
    # Sorted over all partitions; a row's number is its partition's base plus its place within.
    placed = saved(rows.select("id", "size", "text_crc32", hilbert_index(cells, bits).alias("curve"))
                   .orderBy("curve", "id", "text_crc32")
                   .withColumn("place", F.monotonically_increasing_id()), "curve-order")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bases = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"),
                         F.sum("rows").over(everything).alias("total"))
    return (placed.join(F.broadcast(bases), part == F.col("part"))  # one row a partition
            .withColumn("number", F.col("base") + within)
            .withColumn("shard", F.expr(f"(number * {shards} + {shards - 1}) div total"))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "curve", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"number - shard * total div {shards}").alias("slot")))
