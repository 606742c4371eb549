"""Words of whole columns of text as numpy arrays.

A string column reaches a Python task as one Arrow buffer of UTF-8 bytes.
White space is the six ASCII characters 0x20 and 0x09-0x0D, which never occur
inside a multi-byte character, so words can be found on the bytes without
building a Python string per text. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of several texts: byte positions, and the text each word is in."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def portions(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` has about ``max_bytes`` in each part, or one longer text."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets at which its texts begin and end."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Maximal runs without white space; a word never crosses from one text into the next.

    ``cuts`` marks bytes at which a new word begins in any case.
    """
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    if cuts is not None:
        first |= cuts & solid
        last[:-1] |= cuts[1:] & solid[:-1]
    held = offsets[1:] > offsets[:-1]
    begins, ends = offsets[:-1][held], offsets[1:][held] - 1
    first[begins], last[ends] = solid[begins], solid[ends]
    start = np.flatnonzero(first)
    return Words(data, start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, side="right") - 1)


def _powers(size: int) -> np.ndarray:
    """Powers of the multiplier and of its inverse, at least ``size`` of each, kept for the next call."""
    global _KNOWN
    if _KNOWN.shape[1] < size:
        steps = np.empty((2, 1 << size.bit_length()), np.uint64)
        steps[0], steps[1], steps[:, 0] = MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64), 1
        _KNOWN = np.multiply.accumulate(steps, axis=1)
    return _KNOWN


_KNOWN = np.ones((2, 1), np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of bytes, equal for equal bytes wherever they stand."""
    if not len(start):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])
