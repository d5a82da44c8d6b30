"""Words, word hashes and word windows of whole Arrow batches, without per-word Python.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  All six are single bytes in UTF-8, so
words are found on the raw bytes of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text handled at once; the arrays below take up to 40 bytes per byte of it.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of some consecutive rows; ``row`` counts from ``first_row``."""

    first_row: int
    n_rows: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray

    def bounds(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, start of every row and the end); null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows holding about ``limit`` bytes, or one longer row."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def words_of(texts: pa.Array, table: np.ndarray | None = None) -> Iterator[Words]:
    """Words of a string column, in slices of bounded size; every row occurs in one slice.

    ``table`` gives another value for each byte of the text, before it is split.
    """
    data, offsets = text_buffers(texts)
    for first, last in row_slices(offsets):
        part = data[offsets[first]:offsets[last]]
        yield _split(part if table is None else table[part], offsets[first:last + 1] - offsets[first], first)


def _split(data: np.ndarray, offsets: np.ndarray, first_row: int) -> Words:
    n_rows = len(offsets) - 1
    solid = ~_SPACE[data]
    # A row's first byte begins a word even if the row before ends within one.
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | begins[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    ends = np.flatnonzero(solid & (~after | begins[1:])) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    if not len(starts):
        return Words(first_row, n_rows, data, starts, ends, row, np.zeros(0, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.concatenate(([0], starts[1:], [len(data)]))))
    place[:starts[0]] = 0
    powers = np.full(int(place.max()) + 1, _STEP)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    values = _BYTE_VALUES[data] * powers[place]
    values[~solid] = 0
    return Words(first_row, n_rows, data, starts, ends, row, mix(np.add.reduceat(values, starts)))


def join_windows(left: np.ndarray, right: np.ndarray, left_length: int) -> np.ndarray:
    """Hashes of windows made of a left window and the right window that follows it."""
    n = max(0, min(len(left), len(right) - left_length))
    return mix(left[:n] * np.uint64(0xD6E8FEB86659FD93) + right[left_length:left_length + n])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from every word on, built by doubling.

    Windows run over row ends; callers keep those that lie in one row.
    """
    whole, whole_length, power, power_length = None, 0, hashes, 1
    while True:
        if length & power_length:
            whole = power if whole is None else join_windows(power, whole, power_length)
            whole_length += power_length
        if whole_length == length:
            return whole
        power = join_windows(power, power, power_length)
        power_length *= 2
