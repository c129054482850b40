"""Deep-shallow sorting of suffixes.

Shallow: suffixes are sorted by their first characters, eight bytes taken as
one character of a large alphabet. Deep: groups that still agree share long
prefixes, and reading on byte by byte would read those again and again. A blind
trie reads a suffix once: each member of a group is compared with the group's
first, and the place and byte where it branches off put it in order. Members that
branch at one place with one byte form the next, smaller groups.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def _word(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | data[starts + i]
    return out


def _changes(*keys: np.ndarray) -> np.ndarray:
    """True where a row of sorted keys differs from the one before."""
    out = np.zeros(len(keys[0]), bool)
    out[:1] = True
    for k in keys:
        out[1:] |= k[1:] != k[:-1]
    return out


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``data`` (bytes) at ``starts`` by their first
    ``depth`` bytes, which must lie inside ``data``; ``depth`` is at least 16.

    Returns the order (indexes into ``starts``) and, for each place in it, a
    group number: equal numbers mean equal first ``depth`` bytes."""
    first, second = _word(data, starts), _word(data, starts + 8)
    order = np.lexsort((second, first))
    group = np.cumsum(_changes(first[order], second[order])) - 1
    active = np.arange(len(starts))
    rest = np.arange(SHALLOW, depth)
    serial = len(starts)  # numbers of groups made later
    while True:
        # Only groups of two and more have anything left to order.
        g = group[active]
        new = _changes(g) if len(g) else np.zeros(0, bool)
        size = np.diff(np.append(np.flatnonzero(new), len(g)))
        active = active[np.repeat(size > 1, size)]
        if not len(active):
            return order, group
        g = group[active]
        new = _changes(g)
        leader = np.flatnonzero(new)[np.cumsum(new) - 1]
        own = data[starts[order[active]][:, None] + rest]
        differs = own != own[leader]
        branch = np.where(differs.any(1), differs.argmax(1), len(rest))
        same = branch == len(rest)
        at = np.minimum(branch, len(rest) - 1)
        byte = own[np.arange(len(own)), at].astype(np.int64)
        side = np.where(same, 0, np.where(byte > own[leader, at], 1, -1))
        byte[same] = 0
        # Before the leader, who branches earlier is smaller; after it, greater.
        place = np.where(side < 0, branch, -branch)
        by = np.lexsort((byte, place, side, g))
        order[active] = order[active][by]
        split = _changes(g[by], side[by], place[by], byte[by])
        group[active] = serial + np.cumsum(split)
        serial += int(split.sum()) + 1
        active = active[side[by] != 0]
