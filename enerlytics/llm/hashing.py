"""Vectorised word and byte hashes over Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers, a block of a few megabytes at a time, so a task's
memory does not depend on the length of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a single longer text is one block.
BLOCK_BYTES = 1 << 21
#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte.
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: Word bytes mapped to lower case, all others to 0: digits, ASCII letters and every byte of a non-ASCII character.
WORD_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)

_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
        _powers[base] = have if len(have) <= 4 * BLOCK_BYTES else _powers[base]
    return have[:n]


class Block(NamedTuple):
    """Neighbouring texts: the row of the first, all bytes, and where each text begins, with the end."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield Block(at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


class Words(NamedTuple):
    """The words of a block: hash, text (row within the block), first byte and end."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_words(block: Block) -> Words:
    """Lower-cased words of each text, hashed."""
    mapped = WORD_BYTE[block.data]
    inside = mapped != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = block.bounds[(block.bounds > 0) & (block.bounds < len(mapped))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(mapped) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[mapped] * powers(BASE, len(mapped)), out=total[1:])
    value = mix((total[end] - total[start]) * powers(BASE_INVERSE, len(mapped) + 1)[start])
    return Words(value, np.searchsorted(block.bounds, start, side="right") - 1, start, end)


def word_grams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``k`` words that lies in one text, and the number of its first word in the block."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = words.hash[:n].copy()
    for j in range(1, k):
        value *= np.uint64(BASE)
        value += words.hash[j : n + j]
    at = np.flatnonzero(words.row[:n] == words.row[k - 1 :])
    return mix(value[at]), at
