"""A bitmap of fixed size that tells which 64-bit hashes are surely not in a set.

It is small enough to broadcast however large the set grows; a full bitmap only
lets more rows through to the join that follows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.scratch import Scratch

#: 2**24 bits are 2 MiB.
BITS = 24


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the only column of ``hashes``. The driver gets at most 2**18 rows, set by the bitmap's size."""
    rows = (
        hashes.toDF("hash").where("hash is not null").select(F.shiftrightunsigned("hash", 64 - BITS).alias("place"))
        .selectExpr("shiftright(place, 6) AS word", "shiftleft(1L, int(place & 63)) AS bit")
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    )
    words = np.zeros(1 << (BITS - 6), np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words.view(np.uint8)


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without those whose number ``row`` is in ``gone``; both may be of any size.

    Only documents that a bitmap of the numbers can't clear are shuffled to look theirs up.
    """
    gone = Scratch(docs.sparkSession, "gone").write(gone.select("row"), "rows")
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(gone.select(F.xxhash64("row"))))

    @F.pandas_udf("boolean")
    def suspected(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_contain(bitmap.value, hashes.to_numpy(np.int64).view(np.uint64)))

    suspect = suspected(F.xxhash64("row"))
    return docs.where(~suspect).unionAll(docs.where(suspect).join(gone, "row", "left_anti").select(docs.columns))
