"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``id`` and ``root``.

    ``edges`` has two columns of comparable ids; ``root`` is the smallest id reachable.
    Each round hangs every node's larger neighbours below its smallest one, then its
    smaller neighbours likewise; the number of rounds grows with the logarithm of a
    component's width. A node's neighbours are only ever joined or aggregated, never
    gathered, and every round's edges are written to the shared scratch folder.
    Self-links and null ids are ignored; without edges the result is empty.
    """
    a, b = edges.columns
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    links, before = saved(links, "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select(F.col("u").alias("id"), F.col("v").alias("root")).union(
                links.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct())
        before = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        links = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = links.groupBy("u").agg(F.min("v").alias("low"))
        links = (links.join(lowest, "u").where("v != low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(lowest.select("u", F.col("low").alias("v"))).distinct())
        links = saved(links, "links")
