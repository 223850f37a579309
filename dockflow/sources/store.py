"""Writing, reusing and exporting tables.

Writes go through Spark's committer, which leaves a ``_SUCCESS`` marker only
when every task has finished; a folder without it is a partial result and is
never reused.
"""

from __future__ import annotations

import hashlib
import json
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed table."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


# Files that a writing task keeps open, one per partition value; beyond that it sorts the rest of its rows.
OPEN_FILES = 60


@contextmanager
def _many_open_files(spark: SparkSession):
    """Let tasks write to several partitions at once, so that they needn't hold and sort all their rows first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None,
                sort_within=None) -> None:
    """Write Parquet, replacing (``overwrite``) or adding to (``append``) the table."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    # A full overwrite replaces every partition, so rows of months that are
    # gone from the input never linger.
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    with _many_open_files(df.sparkSession):
        w.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def params_key(**params) -> str:
    """Stable key of a parameter set, for naming saved results."""
    text = json.dumps({k: str(v) for k, v in sorted(params.items())}, sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def materialize(spark: SparkSession, compute, folder: str, refresh: bool = False,
                min_rows: int = 2, **params) -> DataFrame:
    """Reuse a saved result keyed by all parameters, else compute and save it.

    ``compute()`` returns the DataFrame. The result is saved only when it
    has at least ``min_rows`` rows; a saved copy is reused only when it is
    completely written and was made for exactly the same parameters.
    ``refresh=True`` recomputes and replaces the saved copy, whatever its size.
    """
    path = f"{folder.rstrip('/')}/{params_key(**params)}"
    saved = is_complete(spark, path)
    if saved and not refresh:
        return spark.read.parquet(path)
    df = compute()
    # Counting needs only a cheap aggregate; the rows are written once below.
    if not saved and df.limit(min_rows).count() < min_rows:
        return df
    write_table(df, path)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header row, replacing earlier exports at ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
