"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage: when an executor is lost, its tasks read
Parquet again instead of repeating earlier steps. Row ids assigned before the
write are fixed by it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import checkpoint_root


_held: list[list[Scratch]] = []


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Drop what operators called inside have written, once their results are stored elsewhere."""
    _held.append([])
    try:
        yield
    finally:
        for scratch in _held.pop():
            scratch.drop_all()


class Scratch:
    """Tables that one run of an operator writes, and may drop once nothing reads them."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"
        self._count = 0
        self._written: list[tuple[DataFrame, str]] = []
        if _held:
            _held[-1].append(self)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self._count += 1
        path = f"{self.folder}/{self._count:03d}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((stored, path))
        return stored

    def drop_all(self) -> None:
        """Delete every table written by this object."""
        self.drop(*[table for table, _ in self._written])

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables written by this object; no later plan may read them."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for location in [p for t, p in self._written if any(t is x for x in tables)]:
            path = jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(conf).delete(path, True)
        self._written = [(t, p) for t, p in self._written if not any(t is x for x in tables)]
