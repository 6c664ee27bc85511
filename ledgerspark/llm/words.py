"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of characters other than space and the control characters 9 to 13. Texts are read
in slices of about a megabyte, so memory does not grow with the Arrow batch; a longer text is a
slice of its own. Hashes are 64-bit multilinear sums with fixed pseudo-random weights, equal on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Bytes between words: white space, or every ASCII character but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_weights = np.empty(0, np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the result."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def weights(n: int) -> np.ndarray:
    """The first ``n`` odd pseudo-random weights."""
    global _weights
    if len(_weights) < n:
        steps = np.arange(1, max(n, 2 * len(_weights), 4096) + 1, dtype=np.uint64)
        _weights = scramble(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _weights[:n]


@dataclass
class Texts:
    """Consecutive rows of a text column: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``, in UTF-8."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same rows with A-Z in lower case."""
        return Texts(self.first, _LOWER[self.data], self.offsets)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Slices of whole rows of a string column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes that do not cross rows: their starts, their ends, and each row's range of runs."""
    n = len(inside)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:n]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each non-empty byte span; the spans are in order and do not overlap."""
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = data[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    values *= weights(int(lengths.max()))[within]
    return scramble(np.add.reduceat(values, first))


@dataclass
class Words:
    """Words of some texts: their byte spans, hashes, and each row's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(texts: Texts, between: np.ndarray = SPACES) -> Words:
    starts, ends, bounds = runs(~between[texts.data], texts.offsets)
    return Words(starts, ends, span_hashes(texts.data, starts, ends), bounds)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words start, none across two rows, and their hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    last = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    total = np.zeros(len(at), np.uint64)
    for k, weight in enumerate(weights(size)):
        total += hashes[at + k] * weight
    return at, scramble(total)


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    words = find_words(texts.lower())
    at, hashes = windows(words.hashes, words.bounds, size)
    cuts = np.searchsorted(at, words.bounds)
    for row in range(len(texts)):
        a, b = words.bounds[row:row + 2]
        if 0 < b - a < size:
            yield scramble((words.hashes[a:b] * weights(b - a)).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.unique(hashes[cuts[row]:cuts[row + 1]])
