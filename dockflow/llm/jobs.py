"""Corpus jobs: one function of (spark, source_dir) each, over the whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (
    decontaminate, fuzzy_passages, inner_products, lexical_search, line_runs, mixing, near_duplicates, personal_data, quality, repeated_bytes, sharding,
)

#: Names of the shards that a corpus is dealt to.
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts and the keep-or-reject verdict of every document."""
    scored = quality.score_quality(_table(spark, source_dir, "documents"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance",
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, ten in a row."""
    return decontaminate.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix_sources(_table(spark, source_dir, "documents")).drop("source")


def shard_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, source_dir, "documents").select("doc_id", "source", "n_chars"), SHARDS)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, source_dir, "documents"), shingle=3, percent=85)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails, addresses and numbers that identify people, in every document."""
    return personal_data.find_personal_data(_table(spark, source_dir, "documents"))


def repeated_line_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier run of lines, and a digest of the text left."""
    left = line_runs.delete_repeated_runs(_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_deleted", F.length("text").alias("n_chars_left"), F.sha2("text", 256).alias("text_sha256"))


def repeated_byte_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document in strings of 200 that the corpus holds more than once, and a digest of the rest."""
    return repeated_bytes.remove_repeated_bytes(_table(spark, source_dir, "documents")).drop("changed")


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, word for word or with changes."""
    return fuzzy_passages.find_shared_passages(_table(spark, source_dir, "documents"))


def top_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` to every fiftieth one, by inner product of components in steps of 1/256."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _table(spark, source_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    return inner_products.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), k=50)
