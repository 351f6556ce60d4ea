"""Texts of an Arrow batch as numpy arrays: bytes, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Length beyond which one unbroken word is cut in two.
BLOCK = 1 << 20
#: Bytes hashed at a time, few enough for a processor's cache; only a longer word takes a whole block.
WINDOW = 1 << 16
_ODD = 0x9E3779B97F4A7C15


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; a null text is empty."""
    return pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()


def slices(sizes: list[int], limit: int = 4 * BLOCK) -> Iterator[slice]:
    """Runs of rows of about ``limit`` in total size, so that memory doesn't follow the batch."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        held += size
        if held >= limit:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def portions(texts: pa.Array, limit: int = BLOCK) -> Iterator[pa.Array]:
    """The array in order, in runs of rows with about ``limit`` bytes of text each."""
    for part in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), limit):
        yield texts[part]


def _letter_values() -> np.ndarray:
    """A random number for each byte of a word, the same for both cases; 0 for bytes between words."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    word = [chr(i).isalnum() or i >= 128 for i in range(256)]
    return np.where(word, values, 0).astype(np.uint64)


_VALUES = _letter_values()


@cache
def _powers(size: int) -> list[np.ndarray]:
    base = 0xD6E8FEB86659FD93
    powers = []
    for x in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, x, dtype=np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return powers


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, in order, and the row each word belongs to.

    Words are runs of letters, digits and non-ASCII bytes; case is folded for
    A to Z.  A polynomial hash over prefix sums hashes every word of a block
    in a few array operations.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        for size in (WINDOW, BLOCK):
            code = _VALUES[data[at:min(at + size, end)]]
            if at + len(code) == end:
                break
            gaps = np.flatnonzero(code == 0)
            if len(gaps):
                code = code[:gaps[-1] + 1]
                break
        powers, inverse = _powers(size)
        edge = np.zeros(len(code) + 1, dtype=bool)
        inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(code), "right")] - at
        edge[inner] = edge[0] = edge[-1] = True
        inside = code != 0
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~inside[:-1]
        after[:-1] |= ~inside[1:]
        first, last = np.flatnonzero(inside & before), np.flatnonzero(inside & after)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code * powers[:len(code)], dtype=np.uint64)])
        found = (sums[last + 1] - sums[first]) * inverse[first]
        found ^= found >> np.uint64(32)
        found *= np.uint64(_ODD)
        hashes.append(found ^ (found >> np.uint64(29)))
        rows.append(np.searchsorted(offsets, at + first, "right") - 1)
        at += len(code)
    return np.concatenate(hashes), np.concatenate(rows)
