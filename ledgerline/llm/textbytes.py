"""Vectorized text handling inside tasks: words, hashes and windows over UTF-8 bytes.

The texts of a batch are laid end to end in one byte array with document offsets, so one
numpy pass serves many documents.  Words are runs of bytes other than space and 0x09-0x0D.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@functools.lru_cache(maxsize=4)
def _powers(base: int, log_size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.ones(1 << log_size, np.uint64)
        for k in range(log_size):
            out[1 << k: 2 << k] = out[: 1 << k] * np.uint64(pow(base, 1 << k, 1 << 64))
    return out


class RunningHash:
    """Hash of any span of a sequence of 64-bit values in constant time per span."""

    def __init__(self, values: np.ndarray):
        log_size = max(16, int(len(values) + 1).bit_length())
        self.inverse = _powers(_BASE_INVERSE, log_size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, log_size)[: len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the offsets of each text; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = 1 << 21):
    """Cut documents into consecutive runs of about ``size`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


class Words:
    """The words of consecutive texts: byte spans, and the number of words before each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        word = ~IS_SPACE[data]
        inner = np.zeros(len(data) + 1, bool)  # the byte continues the word before it
        inner[1:-1] = word[1:] & word[:-1]
        inner[offsets] = False
        self.starts = np.flatnonzero(word & ~inner[:-1])
        self.ends = np.flatnonzero(word & ~inner[1:]) + 1
        self.offsets = np.searchsorted(self.starts, offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        data = LOWER[self.data] if lower else self.data
        return RunningHash(BYTE_VALUES[data]).spans(self.starts, self.ends)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Starts of all windows of ``width`` items that lie within one document."""
    fits = np.ones(offsets[-1], bool)
    lengths = np.diff(offsets)
    tails = np.minimum(lengths, width - 1)
    ends = offsets[1:]
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, ends - tails, 1)
    np.add.at(change, ends, -1)
    return np.flatnonzero(fits & (np.cumsum(change[:-1]) == 0))


def covered(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Mask of the items that lie in a window of ``width`` beginning at one of ``starts``."""
    change = np.bincount(starts, minlength=length + 1)[: length + 1].astype(np.int64)
    change -= np.bincount(np.minimum(starts + width, length), minlength=length + 1)[: length + 1]
    return np.cumsum(change[:length]) > 0
