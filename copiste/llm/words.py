"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the controls 0x09-0x0D; A-Z count as a-z.
Texts are taken from an Arrow string column without copying them into Python strings, and
cut into segments at white space, so one very long text needs memory for its words only.
Equal words have equal hashes in every task and session. Two different words share a hash
with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 18
CHUNK_BYTES = 1 << 22
# For jobs whose tasks read whole texts in Python: less text at once in a worker's memory.
TEXT_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_FOLD = np.arange(1, 257, dtype=np.uint64)
_FOLD[0x41:0x5B] += 32
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        table = np.full(max(size, SEGMENT_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        known = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """Words of consecutive texts. Those of text i are at bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, bytes, offsets) of runs of texts of about ``size`` bytes."""
    data, offsets = text_bytes(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, detached: bytes = b"") -> Words:
    """Every word of the texts whose bytes lie between consecutive offsets of ``data``.

    A byte of ``detached`` that follows an ASCII letter or digit begins a word of its own.
    """
    detach = np.zeros(256, dtype=bool)
    detach[list(detached)] = True
    hashes, starts, ends = [], [], []
    at, total = 0, len(data)
    cuts = np.zeros(total + 1, dtype=bool)
    cuts[offsets] = True
    while at < total:
        to = min(total, at + SEGMENT_BYTES)
        space = _SPACE[data[at:to]]
        if to < total and not space[-1] and not cuts[to]:
            inside = np.flatnonzero(space)
            if len(inside):
                to = at + int(inside[-1]) + 1
            else:
                while to < total and not cuts[to] and not _SPACE[data[to]]:
                    to += 1
            space = _SPACE[data[at:to]]
        between = cuts[at + 1 : to].copy()
        if detached:
            between |= _ALNUM[data[at : to - 1]] & detach[data[at + 1 : to]]
        word = ~space
        first = word.copy()
        first[1:] &= space[:-1] | between
        last = word
        last[:-1] &= space[1:] | between
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        n = to - at
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_FOLD[data[at:to]] * power_table(BASE, n)[:n], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * power_table(BASE_INVERSE, n)[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = to
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` successive words of each text, and their bounds by text.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], sizes)
    end = np.repeat(words.bounds[1:], sizes)
    total = np.zeros(len(at), dtype=np.uint64)
    factors = power_table(BASE, width + 1)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        part = padded[at + k] * factors[k + 1]
        if counts.size and counts.min() < width:
            part[at + k >= end] = 0
        total += part
    return mix(total), bounds
