"""From raw documents to shards: the stages that turn a crawl into training data.

Each stage takes (spark, docs, source_dir) and returns the documents that it
keeps. ``run`` stores every stage's result as Parquet in the shared checkpoint
folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import decontaminate, mixing, near_duplicates, quality, sharding
from dockflow.llm.jobs import SHARDS
from dockflow.llm.membership import without_rows
from dockflow.llm.scratch import Scratch, temporary_tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Null texts are empty and go; repeated rows are judged alike."""
    packed = docs.select("text", "lang", F.struct(*docs.columns).alias("document"))
    return quality.score_quality(packed).where("kept").select("document.*")


def _numbered(spark: SparkSession, docs: DataFrame, purpose: str) -> DataFrame:
    """Stored documents, each a struct with a number of its own, since a doc_id can be missing or repeated."""
    packed = docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row"))
    return Scratch(spark, purpose).write(packed, "documents")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Documents without words, null texts included, all stay."""
    stored = _numbered(spark, docs, "keep-one")
    groups = near_duplicates.group_near_duplicates(stored.select("document.doc_id", "document.text", F.col("row").alias("input_row")), carry=["input_row"])
    return without_rows(stored, groups.where("not kept").select(F.col("input_row").alias("row"))).select("document.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark. Null texts hold none; repeated rows fare alike."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    stored = _numbered(spark, docs, "drop-benchmark")
    found = decontaminate.find_contamination(stored.select(F.col("row").alias("doc_id"), "document.text"), benchmark).where("contaminated")
    return without_rows(stored, found.select(F.col("doc_id").alias("row"))).select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target share of words. A null source is one of its own."""
    return mixing.repeat_documents(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the shard that each document goes to, by its doc_id, or by its text without one. A column named ``shard`` is replaced."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_by_source),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``source_dir``.

    Columns of any name pass through, and an empty table stays empty. Each stage's result is dropped once the next one is stored.
    """
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        with temporary_tables():
            stored = scratch.write(stage(spark, docs, source_dir), name.replace(" ", "-"))
        scratch.drop(docs)
        docs = stored
    return docs
