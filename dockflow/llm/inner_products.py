"""Exact search for the vectors with the largest inner products.

An inner product is the cosine of two vectors times their lengths. So once a query knows k good
candidates, the worst of them tells what cosine a vector of a given length needs at least.
Candidates come in buckets of similar length, longest first. Each bucket has its own
threshold for each query: above 1 the bucket holds nothing for it; a high one leaves only vectors whose
coordinates lie near the query's (coordinate pruning); a low one only those that are long
enough (length pruning). Products of what remains decide.

Queries and candidates are dealt to tiles, each a bounded set of queries and a share of the
candidates, which a task reads as a stream. The best of all tiles are ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in the queries or candidates of a tile, about.
TILE_NUMBERS = 1 << 20
BUCKET = 1024
#: Cosine from which few enough coordinates lie near the query's to look for them.
COORDINATES_FROM = 0.8
FOCUS = 4
#: Room for rounding in thresholds, so that no candidate is lost to it.
ROOM = 1e-9
LOWEST = np.iinfo(np.int64).min
#: Sums of whole numbers below it are exact in doubles.
EXACT = 2.0**53


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    values = np.asarray(vectors.flatten(), np.int64)
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _units(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(lengths, 1)[:, None]


def near_coordinates(units: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of ``units`` that can have ``cosine`` or more with ``query``, by its largest coordinates.

    A row within an angle of the query is within that angle of the query's own angle to each axis.
    """
    near = np.ones(len(units), bool)
    reach = np.arccos(min(cosine, 1.0))
    for axis in np.argsort(-np.abs(query))[:FOCUS]:
        angle = np.arccos(np.clip(query[axis], -1, 1))
        near &= units[:, axis] >= np.cos(min(angle + reach, np.pi)) - ROOM
        near &= units[:, axis] <= np.cos(max(angle - reach, 0)) + ROOM
    return np.flatnonzero(near)


class Tile:
    """Queries of a tile with the best candidates that each has met."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.matrix = matrix
        self.lengths = np.linalg.norm(matrix.astype(np.float64), axis=1)
        self.units = _units(matrix, self.lengths)
        self.worst = np.full(len(ids), LOWEST)  # score that a candidate must reach
        self.best = [np.zeros(0, np.int64)] * 3  # query's place, score, candidate's id

    def _scores(self, queries: np.ndarray, matrix: np.ndarray, longest: float) -> np.ndarray:
        width = min(self.matrix.shape[1], matrix.shape[1])
        kind = np.float64 if longest * self.lengths[queries].max(initial=0) < EXACT else np.int64
        scores = self.matrix[queries, :width].astype(kind) @ matrix[:, :width].T.astype(kind)
        return scores.astype(np.int64)

    def meet(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        """Compare the queries with a bucket of candidates."""
        lengths = np.linalg.norm(matrix.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        ids, matrix, lengths = ids[order], matrix[order], lengths[order]
        span = self.lengths * lengths[0]
        needed = np.where(self.worst > 0, self.worst / np.maximum(span, 0.5), -1.0)
        alive = needed <= 1 + ROOM
        close = alive & (needed >= COORDINATES_FROM)
        found = []
        if close.any() and self.matrix.shape[1] == matrix.shape[1]:
            units = _units(matrix, lengths)
            for query in np.flatnonzero(close):
                rows = near_coordinates(units, self.units[query], needed[query] - ROOM)
                found.append(self._reached(np.array([query]), ids[rows], matrix[rows], lengths[0]))
        else:
            close[:] = False
        rest = np.flatnonzero(alive & ~close)
        for part in np.array_split(rest, len(rest) // BUCKET + 1) if len(rest) else []:
            # The shortest length with which any of these queries can still reach its worst score.
            least = np.where(self.worst[part] > 0, self.worst[part] / np.maximum(self.lengths[part], 0.5), 0).min()
            rows = slice(0, int(np.searchsorted(-lengths, -least * (1 - ROOM), "right")))
            found.append(self._reached(part, ids[rows], matrix[rows], lengths[0]))
        if found:
            self._keep(*(np.concatenate(c) for c in zip(self.best, *found)))

    def _reached(self, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, longest: float) -> tuple:
        """Query, score and id of the candidates that may be among a query's best."""
        scores = self._scores(queries, matrix, longest)
        own = self.ids[queries][:, None] == ids
        scores[own] = LOWEST
        least = self.worst[queries]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, row = np.nonzero((scores >= least[:, None]) & ~own)
        return queries[query], scores[query, row], ids[row]

    def _keep(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.worst[query[last]] = score[last]
        self.best = [c[rank < self.k] for c in (query, score, ids)]

    def result(self) -> pa.RecordBatch:
        query, score, ids = self.best
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(ids), pa.array(score)], names=["query_id", "vec_id", "score"])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, place, asked = None, None, []
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c), np.int64) for c in ("share", "part", "candidate")])
            borders = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *borders], [*borders, len(batch)]):
                rows = batch.slice(start, end - start)
                if not len(rows):
                    continue
                if place != tuple(keys[:2, start]):
                    if tile:
                        yield tile.result()
                    tile, place, asked = None, tuple(keys[:2, start]), []
                if not keys[2, start]:
                    asked.append(rows)
                    continue
                if asked:
                    queries = pa.Table.from_batches(asked).combine_chunks()
                    tile = Tile(np.asarray(queries["vec_id"]), _matrix(queries["vector"].combine_chunks()), k)
                    asked = []
                for at in range(0, len(rows) if tile else 0, BUCKET):
                    bucket = rows.slice(at, BUCKET)
                    tile.meet(np.asarray(bucket["vec_id"]), _matrix(bucket["vector"]))
        if tile:
            yield tile.result()

    return run


def _usable(vectors: DataFrame) -> DataFrame:
    held = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("vector"))
    return held.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, exactly.

    Both tables have vec_id and vector, whole numbers; other columns are ignored. Rows without an id, null
    vectors and those with a null component take no part. Missing components of shorter vectors count as 0. A
    candidate with the query's id is left out. Of queries with equal ids the one with the smallest vector is answered;
    candidates with equal ids all count. Returns query_id, rank (from 1), vec_id and score; ties go
    to the smaller vec_id. Scores must fit 64 bits.
    """
    queries = _usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = _usable(vectors)
    numbers = lambda df: df.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0] or 0
    parts, shares = (-(-numbers(df) // TILE_NUMBERS) or 1 for df in (queries, vectors))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select(every(shares).alias("share"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.lit(0).alias("candidate"), F.lit(0.0).alias("length"), "vec_id", "vector")
    held = vectors.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shares)).cast("int").alias("share"), every(parts).alias("part"), F.lit(1).alias("candidate"), length.alias("length"), "vec_id", "vector")
    tiles = asked.unionAll(held).repartition(parts * shares, "share", "part").sortWithinPartitions("share", "part", "candidate", F.desc("length"))
    found = tiles.select("share", "part", "candidate", "vec_id", "vector").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
