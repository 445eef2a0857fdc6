"""Vectorised views of text columns: byte blocks and 64-bit hashes of words and byte runs.

Arrow hands a text column over as one byte buffer with row offsets. The
functions here work on that buffer with numpy, a few megabytes at a time, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 19
#: Texts handed to a Python worker at once. Spark's default of 10,000 takes hundreds of megabytes in both processes.
BATCH_ROWS = 2_000
#: A batch ends before that many rows once it has these bytes, so long texts come a few at a time.
BATCH_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII letters and every byte of a multi-byte character; all else separates words.
NOT_LETTER = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_BYTE_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def limit_batches(spark: SparkSession) -> None:
    """Have the session hand at most ``BATCH_ROWS`` rows, or ``BATCH_BYTES``, to a Python worker at once; a lower setting stays."""
    for name, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        setting = f"spark.sql.execution.arrow.{name}"
        if not 0 < int(spark.conf.get(setting).rstrip("b")) <= most:
            spark.conf.set(setting, str(most))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text or binary column into runs of rows of at most ``limit`` bytes (a longer row stays whole).

    Yields (first row, end row, bytes, row offsets into them); NULL counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n and their inverses, modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n + 1, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


class RunHashes:
    """Hashes of any byte runs of one block, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(19, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` bytes, by its start."""
        n = max(0, len(self._sums) - width)
        return mixed((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of every word of a block, in order; words are maximal runs of non-separator bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    start = inside[1:-1] & ~inside[:-2]
    end = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    start[edges] |= inside[edges + 1]  # a word never runs on into the next row
    end[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word of a block, in order, A-Z lower-cased."""
    rows, starts, ends = word_spans(data, offsets, separator)
    return rows, RunHashes(LOWER[data]).of(starts, ends)


def word_hash(word: str) -> int:
    """The hash that ``word_hashes`` gives to one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]), np.zeros(256, bool))[1][0])
