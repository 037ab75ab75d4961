"""Hashes of the words of many texts at once.

Words are runs of bytes other than space and \\x09-\\x0D.  A batch of texts is
hashed with a few passes over its bytes, without making a Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit of the input moves half of the output's."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[_SPACE] = 0
_PLAIN = _SPACE.copy()
_PLAIN[[byte for byte in range(33, 127) if not chr(byte).isalnum()]] = True
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BACK = pow(int(_BASE), -1, 1 << 64)


@dataclass
class Words:
    """Word hashes of a run of texts; ``ends[i]`` is the number of words up to text i's end."""

    hashes: np.ndarray
    ends: np.ndarray

    @property
    def begins(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.ends)), self.ends - self.begins)


def raw_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins and the last one ends; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):  # no rows
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array | pa.ChunkedArray, lower: bool = False, plain: bool = False) -> Words:
    """Hash every word of every text; with ``lower``, A-Z count as a-z; with ``plain``, ASCII punctuation as space."""
    data, offsets = raw_bytes(column)
    values = _BYTE_LOWER if lower else _BYTE
    hashes, ends, words = [np.zeros(0, np.uint64)], np.zeros(len(offsets) - 1, np.int64), 0
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        part, cuts = data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        inside = ~(_PLAIN if plain else _SPACE)[part]
        begin = inside.copy()
        begin[1:] &= ~inside[:-1]
        inner = cuts[:-1][cuts[:-1] < len(part)]
        begin[inner] = inside[inner]  # a text's first word, whatever the text before ends with
        starts = np.flatnonzero(begin)
        if len(starts):
            # Each byte counts with a power of its place; dividing by that of the word's start leaves the word's own hash.
            sums = np.add.reduceat(np.where(inside, values[part], np.uint64(0)) * powers(int(_BASE), len(part)), starts)
            hashes.append(mix(sums * powers(_BACK, len(part))[starts]))
        ends[at:to] = words + np.searchsorted(starts, cuts[1:], side="left")
        words += len(starts)
        at = to
    return Words(np.concatenate(hashes), ends)


def windows(words: Words, size: int, base: int = 0xD6E8FEB86659FD93) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all runs of ``size`` words of one text, and the place of each run's first word."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(count, np.uint64)
    for step in range(size):  # Horner's rule over all runs at once
        rolled *= np.uint64(base)
        rolled += words.hashes[step:step + count]
    last = np.repeat(words.ends, words.ends - words.begins)[:count]
    starts = np.flatnonzero(np.arange(count) + size <= last)
    return mix(rolled[starts]), starts


def by_bucket(hashes: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """Cut sorted hashes into the ranges that belong to each bucket."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(hashes)]])
    return [(int(bucket[a]), slice(a, b)) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True) if b > a]


def gather(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal hashes of several arrays: order that sorts them all, where each group begins, group of each sorted entry."""
    hashes = np.concatenate(parts)
    order = np.argsort(hashes)
    new = np.ones(len(hashes), bool)
    new[1:] = np.diff(hashes[order]) != 0
    return order, np.flatnonzero(new), np.cumsum(new) - 1
