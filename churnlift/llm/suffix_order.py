"""Suffix sorting by hashed comparisons, and repeated windows around anchors.

Prefix sums of a polynomial hash give the hash of any substring in constant time,
so a binary search finds how far two suffixes agree, and a mergesort needs only
logarithmic work per comparison. Equal hashes are checked against the bytes.
"""

from __future__ import annotations

from functools import cache

import numpy as np

WINDOW = 400
GRAM = 200
MAX_LEFT = WINDOW - GRAM

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION = np.uint64((1 << 31) - 1)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _table(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(n).bit_length()))[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash modulo 2**64."""
    out = np.zeros(data.size + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table(_BASE, data.size), out=out[1:])
    return out


def window_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one anchor: its hash, its position, and the
    run's first and last start.

    A window's anchor is its leftmost ``GRAM`` bytes of smallest hash, so equal
    windows have their anchor at the same place, wherever they occur.
    """
    prefix = prefix_hashes(data)
    grams = (prefix[GRAM:] - prefix[:-GRAM]) * _table(_INVERSE, data.size - GRAM + 1)
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(29)
    least, span, width = (grams & ~_POSITION) | np.arange(grams.size, dtype=np.uint64), 1, MAX_LEFT + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    anchor = (least & _POSITION).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], anchor.size) - 1
    return grams[anchor[first]], anchor[first], first, last


class Suffixes:
    """Suffixes of one buffer, from ``at`` for ``size`` bytes each, in groups."""

    def __init__(self, data: np.ndarray, at: np.ndarray, size: np.ndarray, group: np.ndarray):
        self.data, self.at, self.size, self.group = data, at, size, group
        self.prefix = prefix_hashes(data)
        self.inverse = _table(_INVERSE, data.size + 1)

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + size] - self.prefix[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes ``a`` and ``b`` share, by binary search."""
        low, high = np.zeros(a.size, dtype=np.int64), np.minimum(self.size[a], self.size[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes(self.at[a], middle) == self.hashes(self.at[b], middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; ``ties`` where they are equal."""
        shared = self.common(a, b)
        a_ends, b_ends = shared == self.size[a], shared == self.size[b]
        last = self.data.size - 1
        smaller = self.data[np.minimum(self.at[a] + shared, last)] < self.data[np.minimum(self.at[b] + shared, last)]
        within = np.where(a_ends & b_ends, ties, np.where(a_ends | b_ends, a_ends, smaller))
        return np.where(self.group[a] == self.group[b], within, self.group[a] < self.group[b])

    def order(self) -> np.ndarray:
        """Bottom-up mergesort; an element's new place is its own rank plus its
        rank in the neighbouring run, found by binary search."""
        n, width = self.at.size, 1
        order, place = np.arange(n), np.arange(n)
        while width < n:
            start = place // width * width
            left = start // width % 2 == 0
            low = np.where(left, np.minimum(start + width, n), start - width)
            high = np.where(left, np.minimum(start + 2 * width, n), start)
            other = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                # Elements of the left run come first among equals.
                earlier = self.before(order[middle], order[open_], ~left[open_])
                low[open_], high[open_] = np.where(earlier, middle + 1, low[open_]), np.where(earlier, high[open_], middle)
            target = np.where(left, place, place - width) + low - other
            merged = np.empty_like(order)
            merged[target] = order
            order, width = merged, 2 * width
        return order


def _equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> bool:
    """Whether every pair of substrings is equal, byte by byte. Few pairs are laid out at a time."""
    for at in range(0, a.size, 512):
        part = slice(at, at + 512)
        steps = np.arange(size[part].max(initial=0))
        inside = steps < size[part, None]
        last = data.size - 1
        same = data[np.minimum(a[part, None] + steps, last)] == data[np.minimum(b[part, None] + steps, last)]
        if not (same | ~inside).all():
            return False
    return True


def _repeated_by_bytes(data: np.ndarray, group: np.ndarray, anchor: np.ndarray, least: np.ndarray,
                       most: np.ndarray) -> np.ndarray:
    """The same answer without hashes, for buffers with a hash collision."""
    seen: dict[tuple, list[tuple[int, int]]] = {}
    for row in range(anchor.size):
        for left in range(least[row], most[row] + 1):
            start = anchor[row] - left
            seen.setdefault((group[row], left, data[start:start + WINDOW].tobytes()), []).append((row, left))
    out = np.zeros((anchor.size, MAX_LEFT + 1), dtype=bool)
    for places in seen.values():
        if len(places) > 1:
            out[tuple(np.transpose(places))] = True
    return out


def repeated_windows(data: np.ndarray, group: np.ndarray, anchor: np.ndarray, least: np.ndarray,
                     most: np.ndarray) -> np.ndarray:
    """For every context and distance from window start to anchor, whether the
    same window occurs in another context of the group.

    A context covers the distances ``least`` to ``most``. Two windows at one
    distance are equal if the text agrees to the anchor's right, where sorted
    suffixes tell from neighbours, and to its left, where hashes do.
    """
    suffixes = Suffixes(data, anchor, WINDOW - least, group)
    order = suffixes.order()
    shared = np.zeros(order.size, dtype=np.int64)
    shared[1:] = suffixes.common(order[:-1], order[1:]) * (group[order[:-1]] == group[order[1:]])
    out = np.zeros((anchor.size, MAX_LEFT + 1), dtype=bool)
    pairs = []
    for left in range(int(least.min()), int(most.max()) + 1):
        rows = np.flatnonzero((least[order] <= left) & (left <= most[order]))
        right_class = np.cumsum(shared < WINDOW - left)[rows]
        rows = order[rows]
        before = suffixes.hashes(anchor[rows] - left, left)
        by_class = np.lexsort((before, right_class))
        same = np.flatnonzero((before[by_class[1:]] == before[by_class[:-1]]) &
                              (right_class[by_class[1:]] == right_class[by_class[:-1]]))
        a, b = rows[by_class[same]], rows[by_class[same + 1]]
        out[a, left] = out[b, left] = True
        pairs.append(np.stack([a, b, np.full(a.size, left)]))
    a, b, left = np.hstack(pairs)
    # Of each pair the longest agreement to the left covers the shorter ones.
    longest = np.lexsort((-left, b, a))
    a, b, left = a[longest], b[longest], left[longest]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:a.size]
    a, b, left = a[new], b[new], left[new]
    if (_equal_bytes(data, anchor[order[:-1]], anchor[order[1:]], shared[1:])
            and _equal_bytes(data, anchor[a] - left, anchor[b] - left, left)):
        return out
    return _repeated_by_bytes(data, group, anchor, least, most)
