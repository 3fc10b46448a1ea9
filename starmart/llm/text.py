"""Whole texts as NumPy arrays: byte views of Arrow columns, words and word-shingle hashes.

Every function works on all texts of a small batch at once.  ``map_texts``
and ``pieces`` keep batches small, so memory is bounded by their size or by the
longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 1 << 18
BATCH_BYTES = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_DEFAULT = "67108864b"
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.random.default_rng(20240607).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.random.default_rng(77).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` with batches of a few megabytes.

    Spark's own bound of 64 MB is held several times over by every task, in
    the executor and in its Python worker.  The session's setting is lowered
    only where it still has that default.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING) == _SPARK_DEFAULT:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(function, schema)


def pieces(batches: Iterator[pa.RecordBatch], *columns: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(sum(np.diff(utf8(batch.column(c))[1]) for c in columns))
        begin = 0
        while begin < batch.num_rows:
            limit = size + (ends[begin - 1] if begin else 0)
            end = max(begin + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and the n + 1 offsets of its texts in them; NULL has no bytes."""
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (n + 1 entries).

    A word is a run of bytes other than space and the control characters 0x09
    to 0x0D; it never spans two texts.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    solid = ~space[1:-1]
    start = np.flatnonzero(solid & (space[:-2] | edge[:-1]))
    end = np.flatnonzero(solid & (space[2:] | edge[1:])) + 1
    return start, end, np.searchsorted(start, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the hash."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def slice_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every slice ``data[start:end]``; equal bytes have equal hashes wherever they stand.

    One running sum of byte values times powers of an odd base gives each
    slice's polynomial as a difference, moved to position 0 by the inverse power.
    """
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def shingles(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, first word and hash of every run of ``length`` words, in text order.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    m = max(0, len(hashes) - length + 1)
    whole = np.flatnonzero(text[:m] == text[length - 1 :]) if m else np.zeros(0, np.int64)
    value = np.zeros(m, np.uint64)
    for k in range(length):
        value += hashes[k : k + m] * _MULTIPLIERS[k]
    short = np.flatnonzero((count > 0) & (count < length))
    rest = np.zeros(len(short), np.uint64)
    for k in range(length - 1):
        has = count[short] > k
        rest[has] += hashes[first[short[has]] + k] * _MULTIPLIERS[k]
    text = np.concatenate([text[whole], short])
    order = np.argsort(text, kind="stable") if len(short) else slice(None)
    return text[order], np.concatenate([whole, first[short]])[order], mix(np.concatenate([value[whole], rest])[order])
