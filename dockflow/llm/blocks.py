"""Words and hashes of whole texts, computed with NumPy on Arrow batches inside tasks.

Texts stay UTF-8 bytes. Every separator used here is ASCII, so splitting bytes
splits characters correctly. A block holds whole documents of a few megabytes
together, which bounds the memory of the arrays derived from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15 | 1
WORD = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and low bits are random."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A random value for each byte value, so that sums over bytes behave as hashes.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later blocks of the same task."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        factors = np.full(max(n, BLOCK_BYTES), base % WORD, dtype=np.uint64)
        factors[0] = 1
        held = _powers[base] = np.multiply.accumulate(factors)
    return held[:n]


def byte_classes(separators: bytes, lower: bool) -> np.ndarray:
    """Lookup table: 0 for separators, else the byte itself, A-Z lower-cased if asked."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Space and the control characters from tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Block:
    """Bytes of some documents; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents; null is the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a block in order; those of document ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values[i] * BASE ** i``; ``span_hash`` reads span hashes off them."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of the hashed sequence, equal for equal content at any place."""
    inverse = powers(pow(BASE, -1, WORD), len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def split_words(block: Block, classes: np.ndarray) -> Words:
    """Find and hash the words of a block; no word crosses documents."""
    mapped = classes[block.data]
    inside = np.zeros(len(mapped) + 2, bool)
    inside[1:-1] = mapped != 0
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    borders = block.offsets[1:-1]
    joined = borders[inside[borders] & inside[borders + 1]]
    opens[joined] = closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    hashes = span_hash(prefix_hashes(BYTE_VALUES[mapped]), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one document."""
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        total[: n - i] = total[: n - i] * np.uint64(BASE) + words.hashes[i:]
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return mix(total), np.arange(n) + size <= last


def winnow(grams: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """True where a gram is the smallest of any window of ``width`` neighbours."""
    n = len(grams)
    padded = np.full(n + 2 * width, np.iinfo(np.uint64).max, np.uint64)
    padded[width : width + n][valid] = grams[valid]
    views = np.lib.stride_tricks.sliding_window_view
    chosen = views(views(padded, width).min(axis=1), width).max(axis=1)[1 : n + 1]
    return valid & (chosen == padded[width : width + n])


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into one list per row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
