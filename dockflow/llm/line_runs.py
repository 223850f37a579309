"""Line dedup: delete later copies of runs of lines.

Lines become ids, and every document a sequence of ids. The suffixes of all
sequences are ranked by their first lines, one more in each pass: the name of a run
is made from the names of the two runs in it that are one line shorter. Suffixes that share a name form an
interval whose common prefix has at least that length. Suffixes alone in their
interval drop out, so each pass works on fewer rows, and the passes end with the
run length asked for: longer repeats are made of overlapping runs of it. Shorter
repeats count on the way where they have many words or are a whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.llm.scratch import Scratch

MIN_LINES = 3
#: A repeated run with so many words counts however few its lines are.
MIN_WORDS = 50


def repeated_suffixes(lines: DataFrame, min_lines: int, scratch: Scratch) -> DataFrame:
    """Runs that an earlier place holds too, as (row, at, length).

    They have ``min_lines`` lines, or fewer that hold ``MIN_WORDS`` words or are all
    of their row. ``lines`` has row, at (place in its row), name, words, and size
    (lines of the row).
    """
    found, live = [], lines.withColumn("last", F.col("words"))
    for length in range(1, min_lines + 1):
        # The first place of each interval; suffixes alone in theirs are not kept.
        groups = live.groupBy("name").agg(F.min(F.struct("row", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        live = scratch.write(live.join(scratch.write(groups, "intervals"), "name"), "suffixes")
        enough = F.lit(length == min_lines) | (F.col("words") >= MIN_WORDS) | (F.col("size") == length)
        found.append(live.where(enough & (F.struct("row", "at") != F.col("first"))).select("row", "at", F.lit(length).alias("length")))
        # Where the run from the next line on has dropped out, the longer run is unique.
        near = Window.partitionBy("row").orderBy("at").rangeBetween(1, 1)
        live = live.withColumn("next", F.first(F.struct("name", "last")).over(near)).where("next is not null").select(
            "row", "at", F.xxhash64("name", "next.name").alias("name"), (F.col("words") + F.col("next.last")).alias("words"), "size", "next.last"
        )
    return reduce(DataFrame.union, found)


def delete_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Delete every run of ``min_lines`` lines or more that stands earlier in the corpus.

    Shorter runs go too if they hold ``MIN_WORDS`` words or are all of a document.
    ``docs`` has doc_id and text. Documents are in the order of the table. Lines
    end at ``\\n`` and are equal when all their characters are; lines without a
    character other than spaces are passed over when runs are compared, and stay.
    Returns one row per input row: doc_id, n_lines, n_deleted and text, what is left
    of it. A null text has no lines and stays null. Of repeated rows the first is kept.
    """
    scratch = Scratch(docs.sparkSession, "line-runs")
    rows = scratch.write(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "documents")
    lines = rows.select("row", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.select("row", "line", _name(F.col("content")).alias("name"), F.regexp_count("content", F.lit(r"\S+")).alias("words")).where("name is not null")
    order = Window.partitionBy("row").orderBy("line")
    lines = scratch.write(lines.withColumn("at", F.row_number().over(order)).withColumn("size", F.count("*").over(Window.partitionBy("row"))), "lines")
    repeated = repeated_suffixes(lines.drop("line"), min_lines, scratch)
    covered = repeated.select("row", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")).distinct()
    places = covered.join(lines, ["row", "at"]).groupBy("row").agg(F.collect_list("line").alias("deleted"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(places, "row", "left").select("doc_id", "text", "deleted").mapInArrow(_without_lines, f"doc_id {kind}, n_lines long, n_deleted long, text string")


def _name(line):
    """Id of a line; null for one without a visible character."""
    return F.when(F.length(F.btrim(line, F.lit(" \t\r\x0b\f"))) > 0, F.xxhash64(line))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, gone = [], [], []
        for text, deleted in zip(batch.column("text").to_pylist(), batch.column("deleted").to_pylist(), strict=True):
            lines = [] if text is None else text.split("\n")
            sizes.append(len(lines)), gone.append(len(deleted or ()))
            if deleted:
                places = set(deleted)
                text = "\n".join(line for i, line in enumerate(lines) if i not in places)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "n_lines", "n_deleted", "text"],
        )
