"""Vectorised word splitting and hashing over Arrow text columns.

Texts stay UTF-8 bytes: words are found with a byte table and named by 64-bit
hashes, so a task never builds one Python string per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
LONG_WORD = 512

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Word bytes when words are separated by ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Word bytes when only digits, lower-case ASCII letters and non-ASCII characters count.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

_HEAD = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Some consecutive rows of a batch: their bytes and where each text begins."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of ``Texts``: byte span and hash of each, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``size`` bytes; NULL reads as empty.

    A longer text forms a run of its own, so memory is bounded by the size or
    by the longest text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(slice(row, stop), data[offsets[row]:offsets[stop]],
                    offsets[row:stop + 1] - offsets[row])
        row = stop
    # Python workers live on between tasks; give back what this batch needed.
    pa.default_memory_pool().release_unused()


def split_words(texts: Texts, is_word: np.ndarray, lower: bool = True) -> Words:
    """Words are maximal runs of bytes marked in ``is_word``; none spans two texts."""
    data = LOWER[texts.data] if lower else texts.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(texts.offsets), np.int64))
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = texts.offsets[:-1] < texts.offsets[1:]
    begins, finals = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    first[begins], last[finals] = inside[begins], inside[finals]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, eight bytes at a time over all spans at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = ends - starts
    out = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live = np.flatnonzero(size <= LONG_WORD)
    at = 0
    while len(live):
        left = size[live] - at
        out[live] = mix(out[live] ^ (lanes[starts[live] + at] & _HEAD[np.minimum(left, 8)]))
        at += 8
        live = live[left > 8]
    for k in np.flatnonzero(size > LONG_WORD):
        digest = hashlib.blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    return out


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside one text, and the first of each text.

    A text with fewer words, but not none, gives its whole word sequence as one
    shingle.
    """
    count = np.diff(words.bounds)
    made = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    begin = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], made)
    width = np.repeat(np.minimum(count, n), made)
    out = mix(width.astype(np.uint64))
    for k in range(n):
        live = width > k
        out[live] = mix(out[live] * np.uint64(0x9E3779B97F4A7C15) ^ words.hashes[begin[live] + k])
    return out, bounds
