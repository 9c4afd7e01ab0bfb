"""Words of whole Arrow batches as 64-bit hashes, without a Python loop.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
#: An odd multiplier with its inverse modulo 2^64, and a random value by byte.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IN_WORD = np.array([not bytes([b]).isspace() for b in range(256)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(size, STEP, np.uint64)), np.cumprod(np.full(size, BACK, np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and the bounds of its rows in them; a
    null row is empty."""
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def blocks(data: np.ndarray, bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts of the data of about ``size`` bytes that split no word."""
    at = 0
    while at < len(data):
        end, span = min(at + size, len(data)), size
        while end < len(data):
            row = bounds[np.searchsorted(bounds, end, "right") - 1]
            space = np.flatnonzero(~IN_WORD[data[max(at, row) : end]])
            if row > at or len(space):
                end = int(max(at, row) + space[-1] + 1) if len(space) else int(row)
                break
            span *= 2
            end = min(at + span, len(data))
        yield at, end
        at = end


def hashed_words(data: np.ndarray, bounds: np.ndarray, at: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of each word between two cuts, in order."""
    part = data[at:end]
    inside = IN_WORD[part]
    first = np.zeros(len(part) + 1, bool)  # where rows begin
    first[bounds[(bounds >= at) & (bounds <= end)] - at] = True
    edge = inside.copy()
    edge[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(edge)
    edge = inside
    edge[:-1] &= ~inside[1:] | first[1:-1]
    ends = np.flatnonzero(edge) + 1
    size = 1 << max(16, (len(part) - 1).bit_length())
    forward, backward = _powers(size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(VALUES[LOWER[part]] * forward[: len(part)])))
    found = (sums[ends] - sums[starts]) * backward[starts]
    found ^= found >> np.uint64(32)  # low bits of the sums depend on few bits
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found, np.searchsorted(bounds, starts + at, "right") - 1
