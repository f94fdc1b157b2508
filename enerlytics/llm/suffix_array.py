"""Suffix arrays, common prefixes and substring search over byte arrays, vectorised with numpy."""

from __future__ import annotations

import numpy as np

#: The smallest numbers of two to eight bytes.
BYTE_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def leading_words(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end.

    ``beyond`` adds that many positions after the end.
    """
    padded = np.concatenate([data, np.zeros(8 + beyond, np.uint8)])
    return np.ndarray((len(data) + beyond,), ">u8", padded.data, strides=(1,)).astype(np.uint64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data`` (under 2**31 bytes) in order, by Larsson and Sadakane's refinement.

    Suffixes are sorted by seven bytes first. Each round then sorts the groups that are still tied by the rank of the
    suffix as many bytes further on as are already settled, which doubles that number; settled groups are left alone.
    """
    n = len(data)
    # Seven bytes, then how many of them there are: the end of the data sorts before a zero byte.
    words = leading_words(data) & ~np.uint64(255) | np.minimum(n - np.arange(n), 7).astype(np.uint64)
    order = np.argsort(words).astype(np.int32)
    if not n:
        return order
    rank = np.zeros(n + 1, np.int32)  # one past the place of the group's first suffix; 0 stands for the end of the data
    key = words[order]
    del words
    tied, depth = np.arange(n, dtype=np.int32), 7
    while True:
        new = np.ones(len(tied), bool)
        new[1:] = key[1:] != key[:-1]
        group = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied), dtype=np.int32), 0))]
        rank[order[tied]] = group + 1
        single = new & np.append(new[1:], True)
        tied, group = tied[~single], group[~single]
        if not len(tied):
            return order
        further = rank[np.minimum(order[tied] + depth, n)]
        key = group.astype(np.uint64) << np.uint64(32) | further.astype(np.uint64)
        again = np.argsort(key)
        order[tied], key = order[tied[again]], key[again]
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, lane: int = 256) -> np.ndarray:
    """For each place in ``order``, the bytes (up to ``most``) its suffix shares with the one before it.

    By Kasai's rule a suffix shares at least one byte less with its neighbour than the suffix one position earlier did. The
    text is walked in lanes of ``lane`` positions side by side, so each comparison starts from what its lane has.
    """
    n = len(data)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    words = leading_words(data, most + 8)
    shared, have = np.zeros(n, np.int32), np.zeros(-(-n // lane), np.int64)
    for step in range(lane):
        at = np.arange(step, n, lane)
        have = np.maximum(have[: len(at)] - 1, 0)
        other = before[at]
        have[other < 0] = 0
        live = np.flatnonzero(other >= 0)
        while len(live):
            differ = words[at[live] + have[live]] ^ words[other[live] + have[live]]
            same = differ == 0
            rest = live[~same]
            if len(rest):  # whole bytes that agree before the first difference
                have[rest] += 7 - np.searchsorted(BYTE_STEPS, differ[~same], side="right")
            have[live[same]] += 8
            live = live[same]
            live = live[have[live] < most]
        have = np.minimum(have, np.minimum(most, n - np.maximum(at, other)))
        shared[at] = have
    return shared[order]


def find(data: np.ndarray, order: np.ndarray, other: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Place in ``order`` of the first suffix of ``data`` that begins with ``other[a : a + length]``, or -1, by binary search.

    ``length`` is a multiple of eight.
    """
    words, wanted = leading_words(data, length), leading_words(other, length)

    def compare(some: np.ndarray, suffix: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffix sorts before, begins with or sorts after the text looked for."""
        out, live = np.zeros(len(some), np.int64), np.arange(len(some))
        for k in range(0, length, 8):
            a, b = words[suffix[live] + k], wanted[at[some[live]] + k]
            out[live] = (a > b).astype(np.int64) - (a < b)
            live = live[a == b]
            if not len(live):
                break
        out[live] = np.where(suffix[live] + length > len(data), -1, 0)  # what the end cuts short sorts first
        return out

    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        less = compare(open_, order[middle]) < 0
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
    inside = np.flatnonzero(low < len(order))
    found = np.full(len(at), -1)
    hit = inside[compare(inside, order[low[inside]]) == 0]
    found[hit] = low[hit]
    return found
