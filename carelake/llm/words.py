"""Words of whole text columns as numpy arrays, found in the UTF-8 bytes without a Python object per word.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z count as a-z.
Every byte of a non-ASCII character is 0x80 or above, so the bytes can be classified one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xFF51AFD7ED558CCD)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True

_powers = {BASE: np.ones(1, dtype=np.uint64), pow(BASE, -1, 2**64): np.ones(1, dtype=np.uint64)}


class Block(NamedTuple):
    """Consecutive texts of a column: ``data`` holds their bytes, text i is data[bounds[i]:bounds[i + 1]]."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Per word: byte range in the block, index of its text in the block, and a 64-bit hash of its bytes."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray


def text_blocks(column: pa.Array, size: int = 1 << 18) -> Iterator[Block]:
    """Cut a string column into runs of whole texts of about ``size`` bytes; a longer text is a block of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, side="right")) - 1)
        yield Block(low, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low])
        low = high


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64."""
    if len(_powers[base]) < n:
        row = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row, dtype=np.uint64)
    return _powers[base][:n]


def range_keys(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of values[start:end], for many ranges at once: equal ranges have equal hashes."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values.astype(np.uint64) * powers(BASE, len(values)), out=sums[1:])
    keys = (sums[end] - sums[start]) * powers(pow(BASE, -1, 2**64), len(values) + 1)[start]
    keys = (keys + (end - start).astype(np.uint64)) * MIX
    keys ^= keys >> np.uint64(32)
    return keys * MIX


def find_words(block: Block) -> Words:
    """All words of a block, in order; no word crosses the border of two texts."""
    low = LOWER[block.data]
    inside = IN_WORD[low]
    cuts = block.bounds[:-1][block.bounds[:-1] < len(low)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = inside[cuts]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, np.searchsorted(block.bounds, start, side="right") - 1, range_keys(low, start, end))


def word_key(word: str) -> int:
    """The hash that ``find_words`` gives to a single word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(find_words(Block(0, data, np.array([0, len(data)]))).key[0])


def signed(keys: np.ndarray) -> np.ndarray:
    """Hashes as Spark's long."""
    return keys.view(np.int64)
