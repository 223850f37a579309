"""Near duplicates by SuperMinHash signatures, banding, verification and components.

Every shingle of a text visits the slots of the signature in an order of its
own; its value in a slot is its rank there plus a random fraction, and a slot
keeps the smallest value. As soon as all slots of a text are taken, later ranks
can't win and the text is done: after a few steps for most texts. Ranks of one
shingle never repeat, so signatures vary less than independent minima do.

Texts with equal shingle sets form one class. Classes that agree in a band of
their signatures are candidates, and every link is confirmed on full sets.
Within a group of candidates each class is first compared with one pivot. Only
where that leaves a group in parts are the classes outside its largest part
compared with all others, in blocks, so no link between parts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import blocks
from dockflow.llm.components import connected_components
from dockflow.llm.membership import bitmap_of, may_contain
from dockflow.llm.scratch import Scratch

SLOTS = 256
#: A pair at the threshold misses every band less often than this.
MISS = 1e-5
#: Classes in a block of the comparison between the parts of a group.
BLOCK = 200
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def band_rows(percent: int) -> int:
    """Slots in a band: as many as still find pairs at the threshold."""
    share = percent / 100
    return max(r for r in range(1, 33) if r == 1 or (1 - share**r) ** (SLOTS // r) <= MISS)


def shingle_sets(block: blocks.Block, classes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and their numbers.

    A text with fewer words than a shingle has one, its whole sequence of words.
    """
    words = blocks.split_words(block, classes)
    grams, valid = blocks.gram_hashes(words, size)
    prefix = blocks.prefix_hashes(words.hashes)
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(grams[start : end - size + 1]))
        elif end > start:
            sets.append(blocks.span_hash(prefix, np.array([start]), np.array([end])))
        else:
            sets.append(grams[:0])
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each set: one row of ``SLOTS`` values, all ``EMPTY`` for an empty set."""
    doc = np.repeat(np.arange(len(counts)), counts)
    out = np.full(len(counts) * SLOTS, EMPTY)
    first = (blocks.mix(shingles + np.uint64(1)) & np.uint64(SLOTS - 1)).astype(np.int64)
    step = (blocks.mix(shingles + np.uint64(2)) & np.uint64(SLOTS - 1)).astype(np.int64) | 1
    for rank in range(SLOTS):
        at = doc * SLOTS + ((first + rank * step) & (SLOTS - 1))
        free = np.flatnonzero(out[at] == EMPTY)
        value = (np.uint64(rank) << np.uint64(32)) | (blocks.mix(shingles[free] + np.uint64(rank + 3)) >> np.uint64(32))
        np.minimum.at(out, at[free], value)
        going = (out.reshape(-1, SLOTS) == EMPTY).any(axis=1)[doc]
        if not going.all():
            doc, shingles, first, step = doc[going], shingles[going], first[going], step[going]
        if not len(doc):
            break
    return out.reshape(-1, SLOTS)


def _class_keys(shingles: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of each set, and one of the set together with the document's id."""
    sums = []
    for salt in (11, 12):
        total = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(blocks.mix(shingles + np.uint64(salt)), out=total[1:])
        ends = np.cumsum(counts)
        sums.append(blocks.mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)))
    return sums[0], sums[1], blocks.mix(sums[0] + blocks.mix(ids.view(np.uint64) + np.uint64(1)))


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def _scan(docs: DataFrame, shingle: int, rows: int, carry: list[str]) -> DataFrame:
    """Set size, set hashes and band keys of every document, and its columns in ``carry``."""
    classes = blocks.byte_classes(blocks.SPACES, lower=True)
    bands = SLOTS // rows

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                shingles, counts = shingle_sets(block, classes, shingle)
                ids = batch.column("doc_id").slice(block.first_row, len(block))
                one, two, key = _class_keys(shingles, counts, _ids(ids))
                slots = signatures(shingles, counts)[:, : bands * rows].reshape(len(counts), bands, rows)
                band = np.full((len(counts), bands), 0, np.uint64) + np.arange(bands, dtype=np.uint64)
                for i in range(rows):
                    band = band * np.uint64(blocks.BASE) + slots[:, :, i]
                band = blocks.mix(band).view(np.int64)[counts > 0]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, pa.array(counts), *(pa.array(x.view(np.int64)) for x in (one, two, key)), blocks.lists(pa.array(band.ravel()), (counts > 0) * bands),
                        *(batch.column(c).slice(block.first_row, len(block)) for c in carry),
                    ],
                    names=["doc_id", "n_shingles", "one", "two", "key", "bands", *carry],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    carried = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select("doc_id", "text", *carry).mapInArrow(scan, f"doc_id {kind}, n_shingles long, one long, two long, key long, bands array<long>{carried}")


def _full_sets(docs: DataFrame, shingle: int, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the documents whose key is in ``wanted`` (node, key, two)."""
    classes = blocks.byte_classes(blocks.SPACES, lower=True)
    held = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted.select("key")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                shingles, counts = shingle_sets(block, classes, shingle)
                _, two, key = _class_keys(shingles, counts, _ids(batch.column("doc_id").slice(block.first_row, len(block))))
                chosen = may_contain(held.value, key) & (counts > 0)
                values = shingles[np.repeat(chosen, counts)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[chosen].view(np.int64)), pa.array(two[chosen].view(np.int64)), blocks.lists(pa.array(values), counts[chosen])],
                    names=["key", "two", "shingles"],
                )

    found = docs.select("doc_id", "text").mapInArrow(scan, "key long, two long, shingles array<long>")
    return found.join(wanted, ["key", "two"]).select("node", "shingles").dropDuplicates(["node"])


def _compare_blocks(percent: int):
    """Links between the classes of two blocks, as pairs of the parts they join."""

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        parts = table.column("part").to_numpy()
        column = table.column("shingles").combine_chunks()
        counts = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy()
        _, codes = np.unique(values, return_inverse=True)
        row = np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(codes, kind="stable")
        codes, row = codes[order], row[order]
        shared = np.zeros((int(asks.sum()), int((~asks).sum())), np.float32)
        place = np.where(asks, np.cumsum(asks), np.cumsum(~asks)) - 1
        # Distinct shingles are taken some thousand at a time, which bounds the matrices.
        for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
            a, b = np.searchsorted(codes, (low, low + 4096))
            sides = []
            for side, length in ((asks, shared.shape[0]), (~asks, shared.shape[1])):
                mine = side[row[a:b]]
                matrix = np.zeros((length, 4096), np.float32)
                matrix[place[row[a:b][mine]], codes[a:b][mine] - low] = 1
                sides.append(matrix)
            shared += sides[0] @ sides[1].T
        union = counts[asks][:, None] + counts[~asks][None, :] - shared
        left, right = np.nonzero((100 * shared >= percent * union) & (parts[asks][:, None] != parts[~asks][None, :]))
        pairs = np.unique(np.stack([parts[asks][left], parts[~asks][right]]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return compare


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, carry: Sequence[str] = ()) -> DataFrame:
    """Group documents whose shingle sets overlap.

    ``docs`` has doc_id and text. Words stand between spaces and control
    characters, A-Z lower-cased. Two documents are linked when their sets of
    ``shingle``-word runs share ``percent`` per cent of their union or more. Returns
    one row per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept, true for one row of each component, which bears that id. Columns named in
    ``carry`` follow as they are.

    Documents without words are linked with nothing and kept. Rows without an id
    can be in a component; they are kept only where none of it has an id. Repeated
    rows are copies: one of them is kept.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    rows = scratch.write(_scan(docs, shingle, band_rows(percent), list(carry)).withColumn("row", F.monotonically_increasing_id()), "signatures")
    head = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    classes = (
        rows.where("n_shingles > 0").groupBy("n_shingles", "one", "two")
        .agg(F.min(head).alias("head"), F.min_by(F.struct("key", "bands"), head).alias("first"))
        .select("n_shingles", "one", "two", "head", F.col("head.row").alias("node"), "first.key", "first.bands")
    )
    classes = scratch.write(classes, "classes")
    members = classes.select("node", F.explode("bands").alias("band"))
    pivots = scratch.write(members.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n"), "pivots")
    near = members.join(pivots, "band").where("node <> pivot").groupBy("node", "pivot").agg(F.count("*").alias("bands"))
    near = scratch.write(near, "candidates")
    involved = near.select(F.explode(F.array("node", "pivot")).alias("node")).distinct()
    sets = scratch.write(_full_sets(docs, shingle, classes.join(involved, "node").select("node", "key", "two")), "sets")

    best = near.groupBy("node").agg(F.max_by("pivot", F.struct("bands", -F.col("pivot"))).alias("pivot"))
    pairs = best.join(sets, "node").join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("others")), "pivot")
    overlap = F.size(F.array_intersect("shingles", "others"))
    confirmed = pairs.withColumn("shared", overlap).where(
        100 * F.col("shared") >= percent * (F.size("shingles") + F.size("others") - F.col("shared"))
    )
    links = scratch.write(confirmed.select(F.col("node").alias("a"), F.col("pivot").alias("b")), "links")

    parts = involved.join(connected_components(links), "node", "left").select("node", F.coalesce("component", "node").alias("part"))
    groups = connected_components(near.select(F.col("node").alias("a"), F.col("pivot").alias("b")))
    placed = scratch.write(parts.join(groups, "node").withColumnRenamed("component", "group"), "parts")
    sizes = placed.groupBy("group", "part").agg(F.count("*").alias("n"))
    split = sizes.groupBy("group").agg(F.max_by("part", "n").alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most")
    blocks_of = lambda n: F.ceil(n / BLOCK).cast("int")
    open_groups = split.select("group", "largest", blocks_of(F.col("n") - F.col("most")).alias("askers"), blocks_of(F.col("n")).alias("asked"))
    open_groups = scratch.write(open_groups, "open-groups")
    sided = placed.join(open_groups, "group").join(sets, "node")
    block = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    shape = lambda df, asks, mine, other: df.withColumn("other", every(F.col(other))).select(
        "group", (block(F.col(mine)) if asks else F.col("other")).alias("asker"), (F.col("other") if asks else block(F.col(mine))).alias("one_asked"),
        F.lit(asks).alias("asks"), "part", "shingles",
    )
    compared = shape(sided.where("part <> largest"), True, "askers", "asked").union(shape(sided, False, "asked", "askers"))
    joined = compared.groupBy("group", "asker", "one_asked").applyInArrow(_compare_blocks(percent), "a long, b long")
    all_links = links.union(joined)

    whole = connected_components(all_links)
    final = classes.join(whole, "node", "left").select("n_shingles", "one", "two", "head", F.coalesce("component", "node").alias("component"))
    final = scratch.write(final, "components")
    leads = final.groupBy("component").agg(F.min("head").alias("lead"))
    named = final.join(leads, "component").select("n_shingles", "one", "two", "lead")
    return rows.join(named, ["n_shingles", "one", "two"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("lead").isNull(), F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("component_id"),
        F.coalesce(F.col("row") == F.col("lead.row"), F.lit(True)).alias("kept"), *carry,
    )
