"""Words of many texts at once, straight from the bytes of an Arrow column.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so the
words of a whole batch are found, and hashed to 64 bits, with a few array
operations and without making a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """Words of consecutive texts: those of text i are [first[i], first[i + 1])."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n + 1, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_POWERS = {base: _powers(base, SLICE_BYTES) for base in (_BASE, _INVERSE)}


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of at most `most` bytes (or one row).

    Yields the first row, the bytes, and the offset of each text in them with
    the end of the last.  Null texts are empty.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Running hashes of the bytes, from which hash_spans() takes those of any span."""
    n = len(data)
    powers, inverse = (_POWERS[b] if n <= SLICE_BYTES else _powers(b, n) for b in (_BASE, _INVERSE))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _LETTERS)[data] * powers[:n], out=total[1:])
    return total, inverse


def hash_spans(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans; equal bytes have equal hashes wherever they stand."""
    total, inverse = sums
    return mix((total[ends] - total[starts]) * inverse[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Bounds and hashes of all words; `fold_case` hashes A-Z as a-z."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    hashes = hash_spans(prefix_hashes(data, fold_case), starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))
