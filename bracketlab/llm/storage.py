"""Intermediate tables in the scratch folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bracketlab.session import scratch_path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    The returned frame has no lineage, so a lost executor costs a re-read and not a
    recomputation, and later steps scan only the columns they need.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
