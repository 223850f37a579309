"""Idempotent micro-batch sinks and the readers that merge them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the rows of one micro-batch (its own partition folder)."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All committed micro-batches of a table, with the batch id as a column."""
    from dockflow.sources.store import path_exists

    if not path_exists(spark, table):
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
    return spark.read.option("basePath", table).parquet(table)


def run_stream(writer, trigger: dict) -> None:
    """Start a configured ``DataStreamWriter`` and wait until it stops.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow":
    True}`` processes what has landed and stops, ``{"processingTime": "1
    minute"}`` keeps polling.
    """
    query = writer.trigger(**trigger).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
