"""Ranking documents for short texts by the words they share.

Each document gets a mask that tells which of an item's terms it holds. Documents with equal masks
form a group, and the masks alone bound what any document of a group can score. Groups are
scored from the highest bound down, until no group left can reach the item's best documents so far.
Most documents share only common words with an item and are never scored.

One pass over the documents stores the counts of terms that the items use. Corpus statistics come
from that table, and a second pass over it finds the best documents. Items are served in waves of
bounded size, each with a vocabulary small enough to broadcast.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.blocks import NOT_ALPHANUMERIC, lists
from dockflow.llm.scratch import Scratch

#: Words in the items of one wave, about; it bounds what is broadcast.
WAVE_WORDS = 1 << 20
#: Long texts are counted in pieces of this many bytes.
PIECE_BYTES = 1 << 20
CAPITALS = bytes(range(65, 91))
#: Lower-cases A-Z and turns all ASCII characters but letters and digits into spaces.
CLEAN = bytes.maketrans(CAPITALS + NOT_ALPHANUMERIC, CAPITALS.lower() + b" " * len(NOT_ALPHANUMERIC))
FREQUENCY_SCALE, LENGTH_SCALE = 1_000_000_000, 1000


def count_terms(text: str | None) -> Counter[bytes]:
    """How often each term stands in a text: runs of ASCII letters, digits and other characters, A-Z in lower case."""
    data, terms, start = (text or "").encode().translate(CLEAN), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        terms.update(data[start:end].split(b" "))
        start = end
    del terms[b""]
    return terms


def _counted(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """For each document with terms its id, number of terms, and the codes and counts of those in ``codes``."""
    held = docs.sparkSession.sparkContext.broadcast(codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = held.value
        for batch in batches:
            rows, sizes, terms, counts, found = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                if not (all_terms := count_terms(text.as_py())):
                    continue
                known = vocabulary.keys() & all_terms.keys()
                rows.append(row)
                sizes.append(all_terms.total())
                found.append(len(known))
                terms.extend(vocabulary[t] for t in known)
                counts.extend(all_terms[t] for t in known)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()),
                 lists(pa.array(terms, pa.int32()), np.array(found, np.int64)), lists(pa.array(counts, pa.int64()), np.array(found, np.int64))],
                names=["doc_id", "size", "terms", "counts"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, size long, terms array<int>, counts array<long>")


def group_by_mask(holders: list[np.ndarray], n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct masks of the terms that documents hold, the documents sorted by mask, and where each mask starts.

    ``holders`` has the documents with each term. Masks come as one row of booleans per group; documents
    without any of the terms are left out.
    """
    words = np.zeros((n_docs, -(-len(holders) // 64)), np.uint64)
    for bit, docs in enumerate(holders):
        words[docs, bit // 64] |= np.uint64(1 << bit % 64)
    docs = np.flatnonzero(words.any(axis=1))
    order = np.lexsort(words[docs].T)
    docs = docs[order]
    held = words[docs]
    starts = np.flatnonzero(np.r_[True, (held[1:] != held[:-1]).any(axis=1)][: len(docs)])
    bits = np.unpackbits(np.ascontiguousarray(held[starts].astype("<u8")).view(np.uint8), axis=1, bitorder="little")
    return bits[:, : len(holders)].astype(bool), docs, starts


class Best:
    """The best documents of an item so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), []
        self.least = 1  # score that a document must reach

    def add(self, scores: np.ndarray, docs: list) -> None:
        good = np.flatnonzero(scores >= self.least)
        self.docs += [docs[i] for i in good]
        self.scores = np.r_[self.scores, scores[good]]
        if len(self.docs) > self.k:
            place = lambda i: (-self.scores[i], self.docs[i] is None, self.docs[i] or 0)
            order = sorted(range(len(self.docs)), key=place)[: self.k]
            self.docs, self.scores = [self.docs[i] for i in order], self.scores[order]
        if len(self.docs) == self.k:
            self.least = max(1, int(self.scores.min()))


def _rank_batch(batch: pa.RecordBatch, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, best: list[Best]) -> None:
    """Update every item's best documents with a batch of counted documents."""
    sizes = np.asarray(batch.column("size"))
    found = np.asarray(batch.column("terms").value_lengths())
    terms, counts = np.asarray(batch.column("terms").flatten()), np.asarray(batch.column("counts").flatten())
    stretch = 100 - 50 + (50 * sizes * n_docs) // n_words
    docs = np.repeat(np.arange(len(batch)), found)
    gains = weights[terms] * ((FREQUENCY_SCALE * counts) // (LENGTH_SCALE * counts + 20 * stretch[docs]))
    order = np.argsort(terms, kind="stable")
    terms, docs, gains = terms[order], docs[order], gains[order]
    ids = batch.column("doc_id")
    for own, top in zip(items, best):
        starts, ends = np.searchsorted(terms, own), np.searchsorted(terms, own, "right")
        spans = [slice(s, e) for s, e in zip(starts, ends) if s < e]
        if not spans:
            continue
        masks, grouped, firsts = group_by_mask([docs[s] for s in spans], len(batch))
        bounds = masks @ np.array([gains[s].max() for s in spans])
        sizes_of = np.diff(np.r_[firsts, len(grouped)])
        falling = np.argsort(-bounds, kind="stable")
        at = 0
        while at < len(falling) and bounds[falling[at]] >= top.least:
            # As many groups at once as can fill the list, none below what is needed.
            upto = at + 1 + int(np.searchsorted(np.cumsum(sizes_of[falling[at:]]), top.k))
            chosen = [g for g in falling[at:upto] if bounds[g] >= top.least]
            members = np.sort(np.concatenate([grouped[firsts[g] : firsts[g] + sizes_of[g]] for g in chosen]))
            scores = np.zeros(len(members), np.int64)
            for s in spans:
                place = np.searchsorted(docs[s], members)
                hit = np.flatnonzero(docs[s][np.minimum(place, s.stop - s.start - 1)] == members)
                scores[hit] += gains[s][place[hit]]
            good = scores >= top.least
            top.add(scores[good], ids.take(pa.array(members[good])).to_pylist())
            at = upto


def _ranked(counted: DataFrame, items: dict, n_terms: int, k: int, item_type: str) -> DataFrame:
    """The best documents of each item within each task."""
    kind = counted.schema["doc_id"].dataType.simpleString()
    total = counted.agg(F.count("*").alias("docs"), F.sum("size").alias("words")).first()
    frequencies = np.zeros(n_terms, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequencies[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in frequencies.tolist()], np.int64)
    held = counted.sparkSession.sparkContext.broadcast((list(items), list(items.values()), weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, weights = held.value
        best = [Best(k) for _ in ids]
        for batch in batches:
            _rank_batch(batch, terms, weights, total.docs, total.words, best)
        for item, top in zip(ids, best):
            if top.docs:
                yield pa.RecordBatch.from_pydict({"item_id": [item] * len(top.docs), "doc_id": top.docs, "score": top.scores}, pa.schema(
                    [("item_id", types[0]), ("doc_id", types[1]), ("score", pa.int64())]))

    from pyspark.sql.pandas.types import to_arrow_schema

    columns = f"item_id {item_type}, doc_id {kind}, score long"
    types = to_arrow_schema(counted.sparkSession.createDataFrame([], columns).schema).types
    return counted.mapInArrow(rank, columns)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best, by shared terms and how rare these are.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Null texts have no terms and match
    nothing. Repeated documents all count and are listed; of items with equal ids the terms are
    joined, and items without an id are one. The weight of a term falls with the number of documents that hold it; its
    gain grows with its count in a document, less in documents longer than the average. Returns item_id, rank
    (from 1), doc_id and score; equal scores go by ascending doc_id, null last.
    """
    scratch = Scratch(docs.sparkSession, "lexical-search")
    item_type = items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", "text")
    waves = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (4 * WAVE_WORDS)) or 1
    found = []
    for wave in range(waves):
        codes: dict[bytes, int] = {}
        held: dict[object, set[int]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(waves)) == wave).toLocalIterator():
            held.setdefault(row.item_id, set()).update(codes.setdefault(t, len(codes)) for t in count_terms(row.text))
        counted = scratch.write(_counted(docs, codes), f"counts-{wave}")
        terms = {item: np.array(sorted(own), np.int32) for item, own in held.items()}
        found.append(scratch.write(_ranked(counted, terms, len(codes), k, item_type), f"ranked-{wave}"))
        scratch.drop(counted)
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
