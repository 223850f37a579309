"""Benchmark decontamination by winnowing.

Of every six neighbouring five-word grams the one with the smallest hash is
kept as a fingerprint, in documents and benchmark items alike. Two texts that
share ten words in a row therefore share a fingerprint inside that span. Each
fingerprint carries the hashes of the words around it, so a joined pair is
extended to the full shared span without going back to the texts.

A bitmap of fixed size, made from the benchmark's fingerprints, drops nearly
all other document fingerprints before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm import blocks
from dockflow.llm.membership import bitmap_of, may_contain
from dockflow.llm.scratch import Scratch

WINDOW = 10
GRAM = 5
#: Fingerprints are at most this many words apart, so a window always holds a whole one.
SPREAD = WINDOW - GRAM + 1
REACH = WINDOW - GRAM

_HIT = pa.struct([("gram", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("around", pa.list_(pa.int64()))])
_HIT_SQL = "array<struct<gram:bigint,at:int,size:int,around:array<bigint>>>"


def _fingerprints(words: blocks.Words, short: tuple[int, ...], keep) -> tuple[pa.Array, np.ndarray]:
    """Fingerprints of each document that pass ``keep``, and how many each has.

    ``short`` lists the lengths of items shorter than a window: every gram of
    such a length is a fingerprint of its own.
    """
    n = len(words.hashes)
    at, size, gram = [], [], []
    for length in (GRAM, *short):
        hashes, valid = blocks.gram_hashes(words, length)
        # Grams of a short length differ from fingerprints of windows.
        hashes = hashes if length == GRAM and not at else blocks.mix(hashes + np.uint64(length))
        chosen = np.flatnonzero(blocks.winnow(hashes, valid, SPREAD) if not at else valid)
        chosen = chosen[keep(hashes[chosen])]
        at.append(chosen), size.append(np.full(len(chosen), 0 if len(at) == 1 else length)), gram.append(hashes[chosen])
    at, size, gram = (np.concatenate(x) for x in (at, size, gram))
    doc = np.searchsorted(words.bounds, at, "right") - 1
    order = np.lexsort((at, doc))
    at, size, gram, doc = at[order], size[order], gram[order], doc[order]
    near = at[:, None] + np.arange(-REACH, WINDOW)
    inside = (near >= words.bounds[doc][:, None]) & (near < words.bounds[doc + 1][:, None])
    around = np.where(inside, words.hashes[np.clip(near, 0, max(n - 1, 0))].view(np.int64), 0) if len(at) else np.zeros((0, WINDOW + REACH), np.int64)
    values = pa.StructArray.from_arrays(
        [
            pa.array(gram.view(np.int64)), pa.array((at - words.bounds[doc]).astype(np.int32)), pa.array(size.astype(np.int32)),
            blocks.lists(pa.array(around.ravel()), np.full(len(at), WINDOW + REACH)),
        ],
        fields=list(_HIT),
    )
    return values, np.bincount(doc, minlength=len(words.bounds) - 1)


def fingerprint_texts(docs: DataFrame, short: tuple[int, ...] = (), bitmap: np.ndarray | None = None) -> DataFrame:
    """Replace ``text`` by n_words and the fingerprints (``hits``) found in the bitmap, if one is given."""
    classes = blocks.byte_classes(blocks.NOT_ALPHANUMERIC, lower=True)
    held = docs.sparkSession.sparkContext.broadcast(bitmap)
    others = [c for c in docs.columns if c != "text"]

    def keep(hashes: np.ndarray) -> np.ndarray:
        return np.ones(len(hashes), bool) if held.value is None else may_contain(held.value, hashes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                words = blocks.split_words(block, classes)
                values, counts = _fingerprints(words, short, keep)
                rows = batch.select(others).slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.diff(words.bounds)), blocks.lists(values, counts)], names=[*others, "n_words", "hits"]
                )

    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField("n_words", T.LongType())])
    return docs.mapInArrow(scan, T.StructType([*schema.fields, T.StructField("hits", T._parse_datatype_string(_HIT_SQL))]))


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow each joined pair of fingerprints to the span that both texts share, if it fills a window."""
    for batch in batches:
        rows = batch.num_rows
        side = lambda name: batch.column(name).flatten().to_numpy().reshape(rows, WINDOW + REACH)
        size, at = batch.column("size").to_numpy(), batch.column("at").to_numpy()
        equal = (side("around") == side("item_around")) & (side("around") != 0)
        left = np.cumprod(equal[:, REACH - 1 :: -1], axis=1).sum(axis=1)
        right = np.cumprod(equal[:, REACH:], axis=1).sum(axis=1)
        whole = np.where(size > 0, right >= size, left + right >= WINDOW)
        start = np.where(size > 0, at, at - left)[whole]
        end = np.where(size > 0, at + size, at + right)[whole]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").filter(pa.array(whole)), batch.column("item_id").filter(pa.array(whole)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
            names=["row", "item_id", "start", "end"],
        )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that a benchmark window covers, and the items they come from.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Words are runs of letters, digits and characters outside ASCII,
    without regard to the case of A-Z. A window is ten words in a row of an item,
    or a shorter item as a whole. Returns one row per input row: doc_id, n_words,
    n_hit, n_items, items_sha256 (of the sorted item ids, comma-joined) and
    contaminated. Null and empty texts have no words. Items without an id mark
    words but are not listed; repeated items count once.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    item_sizes = fingerprint_texts(benchmark.select("item_id", "text"))
    short = tuple(r[0] for r in item_sizes.where(f"n_words between 1 and {WINDOW - 1}").select("n_words").distinct().sort("n_words").collect())
    items = fingerprint_texts(benchmark.select("item_id", "text"), short)
    # An item longer than a window has no use for short grams, nor a short item for others than its own.
    items = items.select("item_id", "n_words", F.explode("hits").alias("hit")).where(
        f"hit.size = if(n_words < {WINDOW}, n_words, 0)"
    )
    items = scratch.write(items.select("item_id", "hit"), "items")
    rows = fingerprint_texts(docs.select("doc_id", "text"), short, bitmap_of(items.select("hit.gram")))
    rows = scratch.write(rows.withColumn("row", F.monotonically_increasing_id()), "documents")
    found = rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    pairs = found.join(items.select("item_id", F.col("hit.gram").alias("gram"), F.col("hit.around").alias("item_around")), "gram")
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    spans = pairs.select("row", "item_id", "at", "size", "around", "item_around").mapInArrow(_extend, f"row long, item_id {item_type}, start int, end int")
    spans = scratch.write(spans.distinct(), "spans")
    hit = spans.select("row", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    return (
        rows.select("row", "doc_id", "n_words").join(hit.join(listed, "row"), "row", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )
