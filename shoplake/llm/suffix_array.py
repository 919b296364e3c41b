"""Suffix arrays and common prefixes of many short byte strings, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes that start there.

    ``ends`` holds, for each position, where its own string ends; a suffix ends there, and
    equal suffixes of different strings follow each other by place. Larsson-Sadakane
    refinement: suffixes are sorted by their first 8 bytes, then the groups that are still
    tied are sorted by the rank of what follows, which doubles the compared length each time.
    """
    n = len(data)
    left = ends - np.arange(n)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    word = np.zeros(n, np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | np.where(left > k, padded[k: n + k], np.uint64(0))
    short = np.flatnonzero(left < 8)  # a suffix comes before those that it begins
    first = np.concatenate([short[np.argsort(left[short], kind="stable")], np.flatnonzero(left >= 8)])
    order = first[np.argsort(word[first], kind="stable")]
    new = np.append(True, (word[order][1:] != word[order][:-1]) | (left[order][1:] < 8) | (left[order][:-1] < 8))
    place = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    alone = new & np.append(new[1:], True)
    open_places, depth = place[~alone], 8
    while len(open_places):
        at = order[open_places]
        follows = at + depth
        inside = follows < ends[at]
        after = np.where(inside, rank[np.where(inside, follows, 0)] + n, at)  # an ended suffix comes first
        key = (rank[at].astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64)
        turn = np.argsort(key, kind="stable")
        at, key = at[turn], key[turn]
        order[open_places] = at
        new = np.append(True, key[1:] != key[:-1])
        rank[at] = open_places[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        alone = new & np.append(new[1:], True)
        open_places, depth = open_places[~alone], depth * 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the length shared with the suffix before it.

    Kasai's scan in text order, where each length is at least the last one less 1. All
    strings are scanned side by side: in each step, every string either compares one more
    byte or moves on to its next suffix. ``starts`` and ``ends`` bound the strings.
    """
    n = len(data)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    end_of = np.repeat(ends, ends - starts)
    shared = np.zeros(n, np.int64)
    at, stop, length = starts.copy(), ends.copy(), np.zeros(len(starts), np.int64)
    live = at < stop
    at, stop, length = at[live], stop[live], length[live]
    while len(at):
        place = rank[at]
        before = order[place - 1]
        mine, other = at + length, before + length
        longer = (place > 0) & (mine < stop) & (other < end_of[before])
        longer &= data[np.minimum(mine, n - 1)] == data[np.minimum(other, n - 1)]
        done = ~longer
        shared[place[done]] = length[done]
        length = np.where(longer, length + 1, np.where(place > 0, np.maximum(length - 1, 0), 0))
        at = at + done
        if (at == stop).any():
            live = at < stop
            at, stop, length = at[live], stop[live], length[live]
    return shared
