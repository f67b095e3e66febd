"""Join helpers that broadcast a side only when its size is checked.

Catalyst already broadcasts a side whose *estimated* size is under
``spark.sql.autoBroadcastJoinThreshold``; its estimate of an aggregate is the size
of the aggregate's input, so a small aggregate over a huge table is never
broadcast by it. :func:`broadcast_if_small` counts such a side (bounded by a
``LIMIT``) and marks it for broadcast only when it provably has few rows. Beyond
the bound the plain shuffle join stays, and AQE splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on rows for a broadcast side. A key set of this size is tens of MB.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_CONF = "bracketlab.broadcast.maxRows"


def broadcast_row_limit(df: DataFrame) -> int:
    """Row bound for broadcasting, from ``bracketlab.broadcast.maxRows`` if set."""
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       superset: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs ``df`` (or ``superset``, a cheaper frame known to have at least as
    many rows) once with a ``LIMIT max_rows + 1`` on top, so it never counts past the
    bound. Use it for sides that are aggregates over large inputs (e.g. frequent
    winners), whose row count is bounded by the data only loosely.
    """
    bound = max_rows if max_rows is not None else broadcast_row_limit(df)
    rows = (superset if superset is not None else df).limit(bound + 1).count()
    return F.broadcast(df) if rows <= bound else df


def semi_join_keys(fact: DataFrame, keys: DataFrame, fact_col: str, key_col: str | None = None,
                   how: str = "left_semi", max_rows: int | None = None,
                   key_superset: DataFrame | None = None) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) fact rows whose key is in ``keys``.

    ``keys`` must be distinct; it is broadcast when :func:`broadcast_if_small` allows
    (counting ``key_superset`` instead, when given).
    """
    key_col = key_col or fact_col
    side = broadcast_if_small(keys.select(F.col(key_col).alias("__key")), max_rows, key_superset)
    return fact.join(side, fact[fact_col] == side["__key"], how)
