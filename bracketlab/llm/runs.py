"""Entry points: each reads its table from a folder and runs one job over all of it."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketlab.llm import (compression_bands, hilbert_shards, host_reputation, language_id, learned_partitions,
                            merge_replay, near_duplicates, packing, pivot_codes, repeated_spans, term_tries,
                            token_files, weak_labels)
from bracketlab.session import scratch_path

#: How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame | None:
    """What people said about abuse in some of the documents; None if the folder has no such table."""
    try:
        labels = spark.read.parquet(f"{folder}/labels.parquet")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return labels.select("doc_id", (F.col("toxic") == 1).alias("abusive"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component."""
    return near_duplicates.link_near_duplicates(_documents(spark, folder))


def _tokenizer(name: str, tokenizers: str | None) -> str:
    """Path of a public tokenizer's file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_file_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as flat token files, then read every document back from them."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), target,
                                  _text(_tokenizer("word_bpe_49k.json", tokenizers)), end_id=1)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into windows of 1024 tokens."""
    packed = packing.pack_documents(_documents(spark, folder),
                                    _text(_tokenizer("byte_bpe_50k.json", tokenizers)), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def replayed_bpe_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = _text(_tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers))
    ids = merge_replay.encode_column(F.col("text"), ranks, SPLIT_PATTERN)
    return _documents(spark, folder).select(
        "doc_id", merge_replay.digest_column(ids, ranks, SPLIT_PATTERN).alias("digest")).select("doc_id", "digest.*")


#: Verdicts on parts of the web that hold whatever a host's reputation says.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by rules and host reputation."""
    return host_reputation.judge_pages(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards along a Hilbert curve; shards differ by one row at most."""
    return hilbert_shards.shard_documents(_documents(spark, folder), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def compression_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, compression ratios and verdict."""
    return compression_bands.judge_documents(_documents(spark, folder))


def quality_classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being junk or abusive, and whether it is kept."""
    return weak_labels.classify_documents(_documents(spark, folder), judged=judged_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return learned_partitions.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def span_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    cut = repeated_spans.remove_repeated_spans(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "cut.*")
    spaced = F.regexp_replace(F.btrim("text", F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's short code, with the error that the code leaves."""
    return pivot_codes.encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def best_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of all that match each benchmark item best."""
    return term_tries.best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the documents by a hash of their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return language_id.identify_languages(_documents(spark, folder), held_out)
