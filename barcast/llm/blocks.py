"""Array views of text columns for operators that run over Arrow batches inside Spark tasks.

A column of strings is handled in blocks of whole documents, about a
megabyte of UTF-8 at a time, so memory stays bounded by the block and the
longest single document. Words are runs of bytes other than space and
\\t-\\r; every hash is 64 bits wide and the same in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
LONG_SPAN = 100

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Byte -> byte with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_VALUE = np.random.Generator(np.random.PCG64(20150102)).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _VALUE[LOWER]
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers[base]
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 2**64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, offsets) for runs of whole rows of a string column; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first:last + 1]
        yield first, data[part[0]:part[-1]], part - part[0]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word of a block, and the number of words before each document.

    ``gaps`` is true for the bytes that separate words.
    """
    word = ~gaps[data]
    begins, stops = word.copy(), word.copy()
    if len(data):
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] |= word[edges]
        stops[edges - 1] |= word[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A hash of the bytes of each span; with ``fold``, A-Z count as a-z.

    Long spans get a cryptographic hash: long texts can be built to share a polynomial one.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    values = (_FOLDED if fold else _VALUE)[data]
    np.cumsum(values * _power(_BASE, len(data)), out=total[1:])
    found = mix((total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    for i in np.flatnonzero(ends - starts > LONG_SPAN):
        span = data[starts[i]:ends[i]]
        found[i] = int.from_bytes(blake2b((LOWER[span] if fold else span).tobytes(), digest_size=8).digest(), "little")
    return found


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, in order."""
    n = max(len(words) - size + 1, 0)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + words[k:k + n])
    return out


class HashCache:
    """Values of 64-bit keys in a direct-mapped table; a key not held is resolved once per call, then stored.

    ``resolve`` maps an array of distinct keys (with the position of one
    occurrence of each) to their values.
    """

    def __init__(self, bits: int, dtype) -> None:
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.zeros(1 << bits, dtype)

    def get(self, keys: np.ndarray, resolve: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        slots = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)
        values = self._values[slots]
        missing = np.flatnonzero((self._keys[slots] != keys) | (keys == 0))
        if len(missing):
            distinct, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            found = resolve(distinct, missing[first])
            values[missing] = found[back]
            at = slots[missing[first]]
            self._keys[at] = distinct
            self._values[at] = found
        return values


def documents(spark, data_dir: str):
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_fold(column: str, folds: int, fold: int):
    """True where the CRC-32 of the id, written as text, leaves ``fold`` on division by ``folds``."""
    from pyspark.sql import functions as F

    return F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold
