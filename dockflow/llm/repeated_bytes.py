"""Remove long byte strings that occur more than once, by prefix-free parsing.

A rolling hash over the text triggers phrase borders: of all short grams inside
a string of the length sought, the leftmost one with the smallest hash is its
trigger. Equal strings have equal triggers at equal places, so only phrases
around the same trigger need comparing. The parse lists the phrases of every
document; its dictionary holds each distinct phrase once. Phrases that occur
twice are repeated as a whole. For triggers with several phrases, the suffixes of
the dictionary's phrases are put in order together, cut at the length sought, and
equal neighbours are repeats. The order is that of 64-bit hashes, as only
equality matters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import blocks
from dockflow.llm.membership import bitmap_of, may_contain
from dockflow.llm.scratch import Scratch

LENGTH = 200
GRAM = 32
#: A trigger with more phrases than this has them compared by blocks, spread over all tasks.
MANY_PHRASES = 2_000
#: Blocks that are neither repeated nor free of repeats are cut into so many smaller ones.
PARTS = 4
#: Bytes of text and rows that a task works on at a time, which bound the memory of its arrays.
TEXT_BYTES = 1 << 18
ROWS = 1_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def smallest_grams(grams: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` grams, the upper 56 bits of the smallest and, below them, its place.

    Of equal grams the leftmost counts. ``width`` is under 256.
    """
    best = grams & ~np.uint64(0xFF)
    span = 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:] + np.uint64(step))
        span += step
    return best


def _document_keys(prefix: np.ndarray, block: blocks.Block, ids: pa.Array) -> np.ndarray:
    texts = blocks.span_hash(prefix, block.offsets[:-1], block.offsets[1:])
    return blocks.mix(texts + blocks.mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))


def _parse(length: int):
    """Phrases of each text: all places whose strings share a trigger, and a hash of what they cover."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text"), TEXT_BYTES):
                n = len(block.data)
                if n < length:
                    continue
                prefix = blocks.prefix_hashes(blocks.BYTE_VALUES[block.data])
                keys = _document_keys(prefix, block, batch.column("id").slice(block.first_row, len(block)))
                at = np.arange(n - GRAM + 1)
                best = smallest_grams(blocks.span_hash(prefix, at, at + GRAM), length - GRAM + 1)
                places = np.arange(len(best))
                doc = np.repeat(np.arange(len(block)), np.diff(block.offsets))[: len(best)]
                inside = places + length <= block.offsets[1:][doc]
                places, best, doc = places[inside], best[inside], doc[inside]
                if not len(places):
                    continue
                offset = (best & np.uint64(0xFF)).astype(np.int64)
                trigger = places + offset
                new = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (doc[1:] != doc[:-1])]))
                last = np.concatenate([new[1:], [len(places)]]) - 1
                first, end = places[new], places[last] + length
                phrase = blocks.mix(blocks.span_hash(prefix, first, end) + offset[new].astype(np.uint64))
                base = block.offsets[doc[new]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[doc[new]].view(np.int64)), pa.array((best[new] >> np.uint64(8)).view(np.int64)), pa.array(phrase.view(np.int64)),
                        pa.array((first - base).astype(np.int32)), pa.array((end - base).astype(np.int32)), pa.array(offset[new].astype(np.int32)),
                    ],
                    names=["key", "trigger", "phrase", "start", "end", "offset"],
                )

    return parse


def _with_key(docs: DataFrame, wanted: DataFrame, others: bool) -> DataFrame:
    """Documents as (doc_id, key, n_bytes, whole_sha256, text); text only where the key may be in ``wanted``.

    With ``others`` unset, documents that are surely not wanted are left out.
    """
    held = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted.select(F.xxhash64("key"))))
    hashed = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text"), TEXT_BYTES):
                rows = batch.slice(block.first_row, len(block))
                keys = _document_keys(blocks.prefix_hashes(blocks.BYTE_VALUES[block.data]), block, rows.column("id"))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(keys.view(np.int64)), rows.column("text")], names=["doc_id", "key", "text"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            likely = may_contain(held.value, batch.column("hash").to_numpy().view(np.uint64))
            text = batch.column("text")
            if not others:
                batch, text, likely = batch.filter(pa.array(likely)), text.filter(pa.array(likely)), likely[likely]
            encoded = [t.encode() for t in text.to_pylist()]
            digests = [None if keep else hashlib.sha256(t).hexdigest() for t, keep in zip(encoded, likely.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("key"), pa.array([len(t) for t in encoded], pa.int64()), pa.array(digests, pa.string()),
                    pa.array([t if keep else None for t, keep in zip(encoded, likely.tolist(), strict=True)], pa.binary()),
                ],
                names=["doc_id", "key", "n_bytes", "whole_sha256", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = hashed.mapInArrow(scan, f"doc_id {kind}, key long, text string").withColumn("hash", F.xxhash64("key"))
    return keyed.mapInArrow(choose, f"doc_id {kind}, key long, n_bytes long, whole_sha256 string, text binary")


def _cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the bytes of the phrases asked for out of each text."""
    for batch in _slices(batches):
        asked = batch.column("asked")
        counts = np.diff(asked.offsets.to_numpy())
        fields = {f.name: asked.flatten().field(i) for i, f in enumerate(asked.type.value_type)}
        owner = np.repeat(np.arange(len(counts)), counts)
        texts = batch.column("text").to_pylist()
        cut = [texts[i][a:b] for i, a, b in zip(owner.tolist(), fields["start"].to_pylist(), fields["end"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(owner)), *(fields[c] for c in ("trigger", "phrases", "start", "offset")), pa.array(cut, pa.binary())],
            names=["key", "trigger", "phrases", "start", "offset", "bytes"],
        )


def _strings(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of the length sought in a batch of phrases: its row, place in the phrase, and hash with its trigger."""
    content = batch.column("bytes").to_pylist()
    sizes = np.array([len(c) for c in content], np.int64)
    data = np.frombuffer(b"".join(content), np.uint8)
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[row] + place
    hashes = blocks.span_hash(blocks.prefix_hashes(blocks.BYTE_VALUES[data]), at, at + length)
    trigger = blocks.mix(batch.column("trigger").to_numpy().view(np.uint64))[row]
    offset = batch.column("offset").to_numpy()[row] - place
    return row, place, blocks.mix(hashes + trigger + offset.astype(np.uint64))


def _runs(batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray, length: int) -> pa.RecordBatch:
    """Spans that repeated strings cover, joined where they start next to each other."""
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])) if len(row) else row
    last = np.concatenate([new[1:], [len(row)]])[: len(new)].astype(np.int64) - 1
    base = batch.column("start").to_numpy()[row[new]]
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(pa.array(row[new])), pa.array((base + place[new]).astype(np.int32)), pa.array((base + place[last] + length).astype(np.int32))],
        names=["key", "start", "end"],
    )


def _order_suffixes(length: int):
    """Find equal strings among phrases that arrive in the order of their triggers."""

    def ready(rows: pa.Table) -> pa.RecordBatch:
        batch = rows.combine_chunks().to_batches()[0]
        row, place, hashes = _strings(batch, length)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        return _runs(batch, row[repeated], place[repeated], length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _slices(batches):
            triggers = batch.column("trigger").to_numpy()
            # The last trigger of a batch may go on in the next one.
            border = int(np.searchsorted(triggers, triggers[-1]))
            if border or (held and held[-1].column("trigger")[-1].as_py() != triggers[0]):
                held.append(batch.slice(0, border))
                if sum(b.num_rows for b in held):
                    yield ready(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(border))
        if held:
            yield ready(pa.Table.from_batches(held))

    return compare


def _cut_blocks(length: int, width: int):
    """Cut phrases into blocks of neighbouring strings, ``width`` of them by their distance to the trigger.

    Blocks look like phrases again. ``whole`` hashes all bytes of a block, ``core``
    those that every one of its strings holds.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            content = batch.column("bytes").to_pylist()
            sizes = np.array([len(c) for c in content], np.int64)
            farthest = batch.column("offset").to_numpy().astype(np.int64)
            nearest = farthest - (sizes - length)
            counts = farthest // width - nearest // width + 1
            row = np.repeat(np.arange(len(sizes)), counts)
            low = ((nearest // width)[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * width
            far = np.minimum(low + width - 1, farthest[row])
            begin = farthest[row] - far
            end = farthest[row] - np.maximum(low, nearest[row]) + length
            prefix = blocks.prefix_hashes(blocks.BYTE_VALUES[np.frombuffer(b"".join(content), np.uint8)])
            base = (np.cumsum(sizes) - sizes)[row]
            trigger = blocks.mix(batch.column("trigger").to_numpy().view(np.uint64))[row]
            whole = blocks.span_hash(prefix, base + begin, base + end) + trigger + far.astype(np.uint64)
            at = base + farthest[row] - low
            # No distance reaches the length, so a core never equals a whole block.
            core = blocks.span_hash(prefix, at, at - width + 1 + length) + trigger + (low + length).astype(np.uint64)
            parts = [content[i][x:y] for i, x, y in zip(row.tolist(), begin.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(row)) for c in ("key", "trigger")), pa.array((batch.column("start").to_numpy()[row] + begin).astype(np.int32)),
                    pa.array(far.astype(np.int32)), batch.column("covered").take(pa.array(row)), pa.array(parts, pa.binary()), *(pa.array(blocks.mix(x).view(np.int64)) for x in (whole, core)),
                ],
                names=["key", "trigger", "start", "offset", "covered", "bytes", "whole", "core"],
            )

    return cut


def _compare_blocks(phrases: DataFrame, length: int, scratch: Scratch) -> list[DataFrame]:
    """Spans of repeated strings in phrases of very common triggers, which no task could compare together.

    A block that occurs twice is repeated as a whole; one whose core no other block
    shares holds no further repeat. What is left is cut into smaller blocks, down to
    single strings. One copy of a repeated block goes on as well where others share
    its core: they may repeat a part of it.
    """
    found = []
    width = length - GRAM + 1
    phrases = phrases.withColumn("covered", F.lit(False))
    while width > 1:
        width = -(-width // PARTS)
        kinds = "key long, trigger long, start int, offset int, covered boolean, bytes binary, whole long, core long"
        cut = scratch.write(phrases.mapInArrow(_cut_blocks(length, width), kinds), "blocks")
        wholes = cut.groupBy("whole").agg(
            F.min("core").alias("core"), F.min(F.struct("key", "start")).alias("first"), (F.count("*") > 1).alias("repeated"), F.max("covered").alias("covered")
        )
        wholes = scratch.write(wholes, "distinct-blocks")
        repeated = wholes.where("repeated").select("whole")
        found.append(cut.where("not covered").join(repeated, "whole", "left_semi").select("key", "start", (F.col("start") + F.length("bytes")).alias("end")))
        # Where all blocks with a core are covered, smaller ones have nothing to add.
        covered = F.col("repeated") | F.col("covered")
        cores = wholes.groupBy("core").agg(F.count("*").alias("n"), F.min(covered).alias("done")).where("n > 1 and not done").select("core")
        firsts = wholes.join(cores, "core", "left_semi").select("whole", "first.key", "first.start", covered.alias("covered"))
        phrases = cut.drop("core", "covered").join(firsts, ["whole", "key", "start"]).drop("whole")
    return found


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text that has any."""
    for batch in _slices(batches):
        out = []
        for size, digest, text, spans in zip(*(batch.column(c).to_pylist() for c in ("n_bytes", "whole_sha256", "text", "spans")), strict=True):
            kept, end, removed, runs = [], 0, 0, 0
            for span in sorted(spans or (), key=lambda s: s["start"]):
                if span["start"] > end or not runs:
                    kept.append(text[end : span["start"]])
                    runs += 1
                    end = span["start"]
                removed += max(span["end"] - end, 0)
                end = max(end, span["end"])
            left = None if text is None else b"".join([*kept, text[end:]])
            out.append((removed, runs, digest if left is None else hashlib.sha256(left).hexdigest(), left))
        removed, runs, digests, left = (list(x) for x in zip(*out))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string()), pa.array(left, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "changed"],
        )


def repeated_spans(docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Spans (key, start, end) of all texts that strings found elsewhere too cover; spans may overlap."""
    texts = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    parse = scratch.write(texts.mapInArrow(_parse(length), "key long, trigger long, phrase long, start int, end int, offset int"), "parse")
    triggers = parse.groupBy("trigger").agg(F.count("*").alias("n"), (F.min("phrase") != F.max("phrase")).alias("mixed")).where("n > 1").drop("n")
    shared = scratch.write(parse.join(scratch.write(triggers, "triggers"), "trigger"), "shared")
    scratch.drop(parse)
    whole = shared.where("not mixed").select("key", "start", "end")

    first = F.min(F.struct("key", "start", "end", "offset")).alias("first")
    dictionary = scratch.write(shared.where("mixed").groupBy("trigger", "phrase").agg(F.count("*").alias("n"), first), "dictionary")
    again = shared.where("mixed").join(dictionary.where("n > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select("key", "start", "end")
    sizes = scratch.write(dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")), "phrases")
    asked = dictionary.join(sizes, "trigger").select("first.*", "trigger", "phrases")
    asked = scratch.write(asked.groupBy("key").agg(F.collect_list(F.struct("start", "end", "offset", "trigger", "phrases")).alias("asked")), "asked")
    texts = _with_key(docs, asked, others=False).dropDuplicates(["key"]).select("key", "text")
    phrases = texts.join(asked, "key").mapInArrow(_cut_phrases, "key long, trigger long, phrases long, start int, offset int, bytes binary")
    phrases = scratch.write(phrases, "phrase-bytes")
    few = phrases.where(F.col("phrases") <= MANY_PHRASES).repartition("trigger").sortWithinPartitions("trigger")
    partly = few.mapInArrow(_order_suffixes(length), "key long, start int, end int")
    spans = whole.union(again).union(partly)
    many = phrases.where(F.col("phrases") > MANY_PHRASES).drop("phrases")
    for more in [] if many.isEmpty() else _compare_blocks(many, length, scratch):
        spans = spans.union(more)
    return spans


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which starts anywhere else too.

    ``docs`` has doc_id and text, read as UTF-8; ``length`` is between 33 and 286.
    All copies go, the first included, and strings are judged on the input. Returns
    one row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs),
    kept_sha256 of the bytes left, and ``changed``: these bytes where the text may
    have lost any, else null. Null and empty texts have no bytes. Repeated rows are
    copies of each other.
    """
    if not GRAM < length < GRAM + 255:
        raise ValueError(f"length must be between {GRAM + 1} and {GRAM + 254}")
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    spans = repeated_spans(docs, length, scratch).distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = scratch.write(spans, "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = _with_key(docs, spans, others=True).join(spans, "key", "left")
    return joined.mapInArrow(_remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, changed binary")
