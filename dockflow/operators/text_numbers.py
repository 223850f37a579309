"""Numbers in place of texts that repeat a lot, such as station names, so that shuffles of trips stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered_texts(df: DataFrame, *columns: str) -> DataFrame:
    """(text, number): every distinct text of ``columns`` with its place in sorted order.

    Numbers therefore compare as their texts do. The list is meant for columns with few
    distinct texts, since it is sorted as one array and broadcast. It reads ``df`` once more.
    """
    texts = df.select(F.explode(F.array(*columns)).alias("text")).where("text is not null").distinct()
    return texts.agg(F.sort_array(F.collect_list("text")).alias("texts")).select(F.posexplode("texts").alias("number", "text"))


def _replaced(df: DataFrame, texts: DataFrame, columns, old: str, new: str) -> DataFrame:
    for c in columns:
        found = F.broadcast(texts.select(F.col(old).alias(c), F.col(new).alias("_found")))
        df = df.join(found, c, "left").drop(c).withColumnRenamed("_found", c)
    return df


def to_numbers(df: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the numbers of its texts in ``columns``, which move to the end; nulls stay null."""
    return _replaced(df, texts, columns, "text", "number")


def to_texts(df: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """Undo :func:`to_numbers`."""
    return _replaced(df, texts, columns, "number", "text")
