"""Seeded, partition-independent hashes used for splits and samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed of the split, the sample and the classifier's random state.
DEFAULT_SEED = 606161690


def seeded_md5(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``'<seed>:<key>'`` (key in decimal)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_bucket(key: Column, seed: int = DEFAULT_SEED, buckets: int = 100) -> Column:
    """First 8 hex digits of :func:`seeded_md5` as an unsigned integer, modulo ``buckets``."""
    head = F.substring(seeded_md5(key, seed), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % buckets).cast("int")


def split_of_bucket(bucket: Column, train: int = 60, val: int = 20) -> Column:
    """``train`` below ``train``, ``val`` below ``train + val``, otherwise ``test``."""
    return (F.when(bucket < train, F.lit("train"))
            .when(bucket < train + val, F.lit("val")).otherwise(F.lit("test")))
