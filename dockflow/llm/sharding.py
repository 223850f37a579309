"""Placing documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns claiming their next free slot until the table is full, so
each holds nearly the same number of slots, and adding or removing a shard
leaves most slots where they were. A document's id picks its slot.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime; with it the table takes under 1 MB wherever it is broadcast.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Index of the shard that owns each slot. ``slots`` is prime and above the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    start = np.array([xxhash.xxh64_intdigest(s, 1) % slots for s in shards], np.int64)
    step = np.array([xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards], np.int64)
    table = np.full(slots, -1, np.int32)
    tried = np.zeros(len(shards), np.int64)
    left = slots
    while left:
        for shard in range(min(len(shards), left)):
            slot = (start[shard] + tried[shard] * step[shard]) % slots
            while table[slot] >= 0:
                tried[shard] += 1
                slot = (start[shard] + tried[shard] * step[shard]) % slots
            table[slot] = shard
            left -= 1
    return table


def assign_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``shard``, the name of the shard that holds each document.

    Rows with equal doc_id go to one shard; a row without an id is placed by its
    text, and one without either by its hash of nothing. All rows and columns are
    kept; an input column named ``shard`` is replaced.
    """
    spark = docs.sparkSession
    owners = lookup_table(shards, slots)
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(owners.tolist())], "slot int, shard string")
    key = F.xxhash64(F.coalesce(F.col("doc_id"), F.xxhash64("text"))) if "text" in docs.columns else F.col("doc_id")
    placed = docs.drop("shard").alias("docs").join(F.broadcast(table.alias("owners")), F.pmod(key, F.lit(slots)) == F.col("owners.slot"))
    return placed.select("docs.*", "owners.shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], files_per_shard: int = 1) -> None:
    """Write one folder per shard. More files per shard spread a large shard over more tasks."""
    part = F.pmod(F.xxhash64(*[c for c in docs.columns if c != "shard"]), F.lit(files_per_shard))
    placed = assign_shards(docs, shards)
    placed.repartition(len(shards) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)
