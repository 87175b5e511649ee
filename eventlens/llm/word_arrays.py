"""Words of whole Arrow text columns as arrays of 64-bit hashes, without a Python loop.

A word is a maximal run of bytes of a given class; A-Z count as a-z. Its hash is a
polynomial of random values of its bytes, then mixed, so equal words have equal hashes and
two different words share one with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(separators: bytes) -> np.ndarray:
    """The value of each byte in a hash; 0 for ``separators``, which end words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up = np.full(n, _BASE, dtype=np.uint64)
        up[0] = 1
        down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        down[0] = 1
        return np.cumprod(up), np.cumprod(down)


def _hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    up, down = _powers(_BLOCK)
    if len(data) <= _BLOCK:
        return mix(np.add.reduceat(values[data] * up[:len(data)], starts) * down[starts])
    out = []  # a text longer than a block: a few words at a time, or one very long word
    ends = np.append(starts[1:], len(data))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")))
        part = data[starts[at]:ends[to - 1]]
        if len(part) <= _BLOCK:
            out.append(_hashes(part, starts[at:to] - starts[at], values))
        else:
            total, factor = np.uint64(0), np.uint64(1)
            for x in range(0, len(part), _BLOCK):
                piece = values[part[x:x + _BLOCK]]
                total += (piece * up[:len(piece)]).sum(dtype=np.uint64) * factor
                factor *= up[-1] * np.uint64(_BASE)
            out.append(mix(np.array([total])))
        at = to
    return np.concatenate(out)


def word_hashes(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text where its words begin, with the
    total at the end. A null text has no words. ``values`` comes from ``byte_class``."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(at) < 2 or at[0] == at[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    inside = values[data] != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    with np.errstate(over="ignore"):
        return _hashes(data, starts, values), np.searchsorted(starts, at)


def text_blocks(batches: Iterator[pa.RecordBatch], column: int,
                block_bytes: int = _BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` so that the texts in ``column`` hold about ``block_bytes`` together; a
    longer text comes alone."""
    for b in batches:
        sizes = np.array(pa.compute.binary_length(b.column(column)).fill_null(0), dtype=np.int64)
        total, begin = np.cumsum(sizes), 0
        while begin < len(sizes):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + block_bytes, side="right")))
            yield b.slice(begin, end - begin)
            begin = end
