"""Words and bytes of whole Arrow text columns as NumPy arrays, without a Python object per word."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; keeps the working arrays in the processor's cache.
BLOCK = 1 << 19
#: Bytes of text that one step works on, unless a single text is longer.
TEXT_BLOCK = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def text_bytes(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry at the end); null is empty."""
    column = pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "")
    column = (pc.utf8_lower(column) if lower else column).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def return_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps its Python workers for later stages, so what they hold on to counts
    against the executor as long as it lives.
    """
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError, TypeError):  # other systems have no such call
        pass


def text_parts(batch: pa.RecordBatch, column: str = "text", size: int = TEXT_BLOCK,
               rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds at most ``size`` bytes of text, or one text, and at most ``rows`` texts.

    What the work on the parts has freed is given back after the last one.
    """
    offsets = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        to = min(to, at + rows) if rows else to
        yield batch.slice(at, to - at)
        at = to
    return_memory()


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another hash function."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x2545F4914F6CDD1D) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every span; spans follow each other and are not empty."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK)))
        low, high = starts[at], ends[to - 1]
        power, inverse = powers(max(2 * BLOCK, 1 << int(high - low).bit_length()))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[:high - low], out=sums[1:])
        out[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * inverse[starts[at:to] - low]
        at = to
    return mixed(out)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of lower-case texts, and where each text's words begin in that list.

    A word is a run of letters, digits and non-ASCII bytes within one text.
    """
    inside = _WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, begins: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the text of each.

    A text with fewer words, but at least one, has one shingle of them all.
    """
    counts = np.diff(begins)
    text = np.repeat(np.arange(len(counts)), counts)
    runs = max(0, len(hashes) - width + 1)
    total = np.zeros(runs, dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + hashes[k:k + runs]
    whole = text[:runs] == text[width - 1:]
    few = np.flatnonzero((counts > 0) & (counts < width))
    sums = np.zeros(len(few), dtype=np.uint64)
    for k in range(width - 1):
        more = counts[few] > k
        sums[more] = sums[more] * _STEP + hashes[begins[few[more]] + k]
    return (mixed(np.concatenate([total[whole], sums])), np.concatenate([text[:runs][whole], few]))
