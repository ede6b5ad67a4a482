"""Numpy views of Arrow text columns: their bytes, words and hashes of spans.

A span's hash is a polynomial over its bytes modulo 2**64 with a random
value per byte, taken from prefix sums, so the hash of any span costs the same
whatever its length.  The result is mixed, and the length is part of it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this many bytes, which bounds the memory of a task.
RUN_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_random = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES = _random * np.uint64(2) + np.uint64(1)
# The same with A-Z taken as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[32, 9, 10, 11, 12, 13]] = False

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 4 * RUN_BYTES:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextRun:
    """The bytes of consecutive rows of a batch; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    batch: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def column(self, name: str) -> pa.Array:
        return self.batch.column(self.batch.schema.get_field_index(name))

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def text_runs(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = RUN_BYTES, rows: int = 1 << 20) -> Iterator[TextRun]:
    """Cut batches into runs of at most ``limit`` text bytes and ``rows`` rows; a longer text stands alone.  A null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = min(start + rows, max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1))
            yield TextRun(batch.slice(start, stop - start), data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start])
            start = stop


class SpanHashes:
    """Hashes of spans of a byte array, from prefix sums over it."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        n = len(data)
        self.unpower = _power_table(pow(_BASE, -1, 2**64), n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * _power_table(_BASE, n + 1)[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        length = (stop - start).astype(np.uint64)
        return mix((self.sums[stop] - self.sums[start]) * self.unpower[start] + length * np.uint64(0xD6E8FEB86659FD93))


def word_spans(run: TextRun) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word of a run; words never cross texts."""
    inside = IS_WORD_BYTE[run.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = run.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, stop, np.searchsorted(run.bounds, start, "right") - 1


def shingles(words: np.ndarray, text_no: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words and their text numbers; a shorter text has one shingle of all its words."""
    counts = np.bincount(text_no, minlength=n_texts)
    ends = np.cumsum(counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    positions = np.arange(len(words))
    left = ends[text_no] - positions
    take = (left >= size) | (positions == ends[text_no] - counts[text_no])
    positions, left, owner = positions[take], left[take], text_no[take]
    out = np.zeros(len(positions), np.uint64)
    for k in range(size):
        out = (out + np.where(k < left, padded[positions + k], np.uint64(k + 1))) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out), owner
