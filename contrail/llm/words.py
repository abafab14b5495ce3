"""Words, their fingerprints and word windows of Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than blank and tab to carriage return
(0x20, 0x09 to 0x0D). Work goes through texts in slices of a few megabytes, so a
task's memory depends on the slice size and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.RandomState(20).randint(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1`` modulo 2^64, kept for the next slice."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def text_slices(table: pa.RecordBatch | pa.Table, *columns: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Consecutive rows of ``table`` whose texts in ``columns`` add up to about ``most_bytes`` (one row at least)."""
    table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
    if not table.num_rows:
        return
    ends = np.cumsum(sum(pc.fill_null(pc.binary_length(table[c]), 0).to_numpy().astype(np.int64) for c in columns))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = min(at + SLICE_ROWS, max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right"))))
        yield table.slice(at, to - at)
        at = to


@dataclass
class Words:
    """Words of a run of texts: byte ``start`` and ``end`` in ``data``, and the row ``doc`` of each.

    Text ``i`` lies at ``bounds[i]`` to ``bounds[i + 1]`` of ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)


def split_words(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> Words:
    """Words of every text; null and empty texts have none. ``lower`` maps A-Z to a-z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(body, np.uint8)[bounds[0]:bounds[-1]] if body is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(first)
    return Words(data, start, np.flatnonzero(last) + 1, np.searchsorted(bounds, start, "right") - 1, bounds)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    n = len(words.data)
    if not n:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[words.data] * _power(_BASE, n), out=sums[1:])
    value = (sums[words.end] - sums[words.start]) * _power(_INVERSE, n)[words.start]
    return mix(value + (words.end - words.start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp fingerprints of each ``size`` consecutive word fingerprints; those that
    cross into the next text are included (see ``window_starts``)."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= _STEP
        total += hashes[k:k + n]
    return mix(total + np.uint64(size))


def window_starts(doc: np.ndarray, size: int) -> np.ndarray:
    """Positions where ``size`` consecutive words lie in one text."""
    n = max(0, len(doc) - size + 1)
    return np.flatnonzero(doc[:n] == doc[size - 1:size - 1 + n])


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, as ``(text row, 48-bit fingerprint)`` sorted by both.

    A text with fewer than ``size`` words has one shingle, its whole sequence; a text
    without words has none.
    """
    hashes, counts = word_hashes(words), words.counts()
    at = window_starts(words.doc, size)
    docs, values = [words.doc[at]], [window_hashes(hashes, size)[at]]
    for short in range(1, size):
        at = window_starts(words.doc, short)
        at = at[counts[words.doc[at]] == short]
        if len(at):
            docs.append(words.doc[at])
            values.append(window_hashes(hashes, short)[at])
    # Row number and fingerprint share one number, so that one sort orders both.
    both = np.sort((np.concatenate(docs).astype(np.uint64) << np.uint64(48)) | (np.concatenate(values) >> np.uint64(16)))
    new = np.ones(len(both), bool)
    new[1:] = both[1:] != both[:-1]
    both = both[new]
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1)
