"""Merging the many small files of a stream's log into few files per day.

A stream adds one folder for each micro-batch. A run of :func:`compact` rewrites the days that batches since the
last run touch, under ``_by_day/upto=<last batch>/day=<day>`` in the same table. Spark marks that folder as complete
only when every file is written, and readers look at complete folders alone: until the mark appears they see the
old files, then the new ones. So a run that stops halfway changes nothing, and the next one repeats it.

The stream can go on meanwhile; its later batches are read as they are until the next run. Files that a run
replaces are no longer read. They stay for readers that began before, and :func:`superseded` names them for removal.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sources.store import is_complete
from dockflow.streaming.sinks import BATCH_COLUMN

FOLDER = "_by_day"
ROWS_PER_FILE = 20_000_000


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().toString() for status in found]


def _number(folder: str, name: str) -> int:
    return int(re.search(rf"/{name}=(\d+)(/|$)", folder)[1])


def _state(spark: SparkSession, table: str) -> tuple[int, list[str], list[str]]:
    """Last batch that is merged, the newest folder of each day, and the complete batches since."""
    versions = [v for v in _folders(spark, f"{table}/{FOLDER}/upto=*") if is_complete(spark, v)]
    days: dict[str, str] = {}
    for version in sorted(versions, key=lambda v: _number(v, "upto")):
        days |= {day.rsplit("/", 1)[1]: day for day in _folders(spark, f"{version}/day=*")}
    merged = max((_number(v, "upto") for v in versions), default=-1)
    batches = [b for b in _folders(spark, f"{table}/{BATCH_COLUMN}=*") if _number(b, BATCH_COLUMN) > merged and is_complete(spark, b)]
    return merged, list(days.values()), batches


def _read(spark: SparkSession, folders: list[str], columns) -> list[DataFrame]:
    return [spark.read.parquet(*folders).select(*columns)] if folders else []


def read_log(spark: SparkSession, table: str, columns) -> DataFrame:
    """All rows of a stream's table, merged or not. Raises ``FileNotFoundError`` before the first batch."""
    _, days, batches = _state(spark, table)
    if not days and not batches:
        raise FileNotFoundError(table)
    return reduce(DataFrame.unionAll, _read(spark, days, columns) + _read(spark, batches, columns))


def compact(spark: SparkSession, table: str, columns, time: str) -> bool:
    """Merge the batches since the last run into the files of their days, by the column ``time``.

    Only days with new rows are rewritten. Returns whether there was anything to merge.
    """
    _, days, batches = _state(spark, table)
    if not batches:
        return False
    day = F.to_date(time).cast("string")
    new = _read(spark, batches, columns)[0].withColumn("day", day)
    touched = {f"day={r.day or '__HIVE_DEFAULT_PARTITION__'}" for r in new.select("day").distinct().toLocalIterator()}
    old = _read(spark, [d for d in days if d.rsplit("/", 1)[1] in touched], columns)
    rows = reduce(DataFrame.unionAll, [new, *[df.withColumn("day", day) for df in old]])
    last = max(_number(b, BATCH_COLUMN) for b in batches)
    (rows.repartition("day").sortWithinPartitions("day", time).write.mode("overwrite").partitionBy("day")
     .option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{table}/{FOLDER}/upto={last}"))
    return True


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Folders that no new reader of the table looks at."""
    merged, days, _ = _state(spark, table)
    every = _folders(spark, f"{table}/{FOLDER}/upto=*/day=*") + [b for b in _folders(spark, f"{table}/{BATCH_COLUMN}=*") if _number(b, BATCH_COLUMN) <= merged]
    newer = lambda folder: "/upto=" in folder and _number(folder, "upto") > merged
    return sorted(f for f in every if f not in days and not newer(f))
