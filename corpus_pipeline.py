"""From raw documents to packed training windows, in five stages.

Each stage takes the rows that its predecessor kept, written to the shared scratch folder
in between. All but the last return documents with their columns as they came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bracketlab.llm import compression_bands, near_duplicates, packing, repeated_spans, weak_labels
from bracketlab.llm.runs import judged_documents
from bracketlab.llm.storage import saved


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weakly trained classifier takes for neither junk nor abuse."""
    models = weak_labels.fit(docs, judged=judged_documents(spark, folder))
    return docs.where(weak_labels.accepted(weak_labels.bad_chance(F.col("text"), models)))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and neither repeat themselves nor resist compression."""
    measured = compression_bands.measures(F.col("text"))
    return docs.where(~compression_bands.base_failed(measured) & compression_bands.within_bands(measured))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Rows that share an id are told apart by their texts; of rows with one id and text, the
    first by the other columns stays. Rows without an id belong to no group and stay.
    """
    # Rows travel whole in one column, so that no name among theirs can clash.
    known = docs.where("doc_id IS NOT NULL").select(
        "doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.struct("*").alias("row"))
    copies = near_duplicates.link_near_duplicates(known, "key").where("NOT kept").select("key").distinct()
    place = F.row_number().over(Window.partitionBy("key").orderBy("row"))
    first = known.join(copies, "key", "left_anti").withColumn("place", place).where("place = 1")
    return first.select("row.*").union(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("row"))
    changed, text = F.col("cut.n_removed") > 0, F.col("cut.text")
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return repeated_spans.remove_repeated_spans(whole).select(
        *[F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
          for c in docs.columns])


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All tokens of all documents in windows of 1024."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read(), end_id=0)


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` of a folder through all stages; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
