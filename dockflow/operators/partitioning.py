"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``keys`` into an explicit number of partitions.

    Grouped Python steps (``applyInPandas``) are CPU-bound per group even when
    their input is small in bytes; adaptive execution would otherwise merge
    such a shuffle into one or two tasks. An explicit count is kept as given,
    and the following ``groupBy`` on the same keys reuses this partitioning
    instead of shuffling again.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def ensure_parallel(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A large input is split by the file reader and is returned untouched; a
    table stored as one unsplittable row group would otherwise be parsed by a
    single task. The check only plans the scan; it reads no data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
