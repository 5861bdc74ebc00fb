"""Vectorised 64-bit hashing of the words and byte windows of many texts at once.

Spark hands each task Arrow batches of texts. The helpers here read the text bytes
straight from those batches and hash every word, word shingle or fixed-length byte window
with numpy, so no Python loop runs per word. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the scratch arrays of a task (about 60 bytes for each).
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``fold_case`` A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        grown = np.full(max(n, CHUNK_BYTES + 1024), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) of runs of whole texts.

    A run holds about ``chunk_bytes`` or one longer text. NULL texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_hash(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash; differences of it give the hash of any substring."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(fold_case)[data] * _power(_BASE, len(data)), out=total[1:])
    return total


def substring_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * _power(_INVERSE, len(prefix))[start])


def window_hash(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position that has as many."""
    prefix = prefix_hash(data)
    n = len(data) - width + 1
    return mix((prefix[width:] - prefix[:n]) * _power(_INVERSE, n)) if n > 0 else np.zeros(0, np.uint64)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, offsets: np.ndarray, prefix: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and the index of each text's first word.

    ``prefix`` is the :func:`prefix_hash` of ``data``. Words are runs of bytes other than space and the controls 9 to 13; they end with
    their text. The last array has one more entry than there are texts.
    """
    letter = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=letter[1:-1])
    begins, ends = letter[1:] & ~letter[:-1], letter[:-1] & ~letter[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    both = inner[letter[inner] & letter[inner + 1]]
    begins[both] = True
    ends[both] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return substring_hash(prefix, start, end), start, end, np.searchsorted(start, offsets)


def word_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``width`` words, and which windows stay inside one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + n]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return mix(out), text[:n] == text[width - 1:]


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]
