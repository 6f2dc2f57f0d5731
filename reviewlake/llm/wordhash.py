"""Words of a batch of texts as 64-bit hashes, computed with numpy over the raw UTF-8 bytes.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, which
is the same as a run of such characters, because UTF-8 keeps ASCII bytes apart.
No Python object is made per word, so a task handles millions of words a second
in memory bounded by the slice size (a single longer text is its own slice).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256)
    if lower:
        codes[65:91] += 32
    return mix((codes + 1).astype(np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows whose texts hold about ``limit`` bytes; one long text stands alone."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows, start + rows)
        yield batch.slice(start, end - start)
        start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text."""
    is_space = np.zeros(256, bool)
    is_space[list(_SPACES)] = True
    inside = ~is_space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # a word never spans two texts
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(column: pa.Array, lower: bool = True) -> Words:
    """Hash every word of every text; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    starts, ends, first = word_bounds(data, offsets)
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * _powers(_BASE, size)[:len(data)], out=sums[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    return Words(mix((sums[ends] - sums[starts]) * _powers(inverse, size)[starts]), first)


def hash_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words inside one text, and the text each run belongs to.

    A text with fewer words, but at least one, gives its whole sequence as one run.
    """
    counts = np.diff(words.first)
    size = len(words.hashes)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    span = min(length, size)
    rolled = np.zeros(size - span + 1, np.uint64)
    for i in range(span):
        rolled = (rolled ^ words.hashes[i:size - span + 1 + i]) * np.uint64(_BASE)
        rolled ^= rolled >> np.uint64(29)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = (owner[:size - span + 1] == owner[span - 1:]) if span == length else np.zeros(size - span + 1, bool)
    short = np.flatnonzero((counts > 0) & (counts < length))
    rest = np.zeros(len(short), np.uint64)
    for i in range(length - 1):
        live = counts[short] > i
        nxt = (rest ^ words.hashes[np.minimum(words.first[short] + i, size - 1)]) * np.uint64(_BASE)
        rest = np.where(live, nxt ^ (nxt >> np.uint64(29)), rest)
    values = np.concatenate([rolled[whole], mix(rest ^ counts[short].astype(np.uint64))])
    texts = np.concatenate([owner[:size - span + 1][whole], short])
    return values, texts
