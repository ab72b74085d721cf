"""Whole columns of text as byte arrays: word and line bounds, and 64-bit hashes of any span.

Python functions over documents take Arrow batches and work on a few megabytes of text at
a time, so memory follows the longest document, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def combine(*parts: np.ndarray) -> np.ndarray:
    """One hash for each tuple of hashes, order mattering."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = mix(total * np.uint64(3) + part)
    return total


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        def table(base: int) -> np.ndarray:
            steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)
        _powers = table(_BASE), table(_INVERSE)
    return _powers


class Texts:
    """Consecutive rows of one text column; nulls count as empty texts."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        raw = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        self.bounds = ends - ends[0]
        self.data = raw[ends[0]:ends[-1]]
        self.rows = len(column)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes; a run never crosses two rows."""
        first = np.zeros(len(inside) + 1, bool)
        first[self.bounds] = True
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        cut = first & before & after
        change = before != after
        return np.flatnonzero((change & after) | cut), np.flatnonzero((change & before) | cut)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words, the runs without white space."""
        return self.spans(~SPACE[self.data])

    @cached_property
    def word_rows(self) -> np.ndarray:
        return self.row_of(self.words[0])

    def sums(self, lower: bool = False) -> np.ndarray:
        """Running sums from which hashes() reads the hash of any span."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER_CODES if lower else _CODES)[self.data] * _power_tables(n + 1)[0][:n], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span that depends on its bytes alone."""
        return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.hashes(*self.words, self.sums(lower))

    def per_row(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, minlength=self.rows).astype(np.int64)


def pieces(batch: pa.RecordBatch, text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most so many bytes of text, or one longer row alone."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    start = 0
    total = np.cumsum(lengths)
    while start < len(lengths):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, keep: list[str], fields: list[StructField],
              compute: Callable[[pa.RecordBatch, Texts], list[pa.Array]], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each document, followed by what ``compute`` returns for it.

    Columns outside ``keep`` are not read, so names that clash with the new fields do no harm.
    """
    schema = StructType([docs.schema[c] for c in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text):
                made = compute(part, Texts(part.column(text)))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + made, names=schema.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
