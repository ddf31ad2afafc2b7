"""Static three-way binary fuse filters over 64-bit keys, built with numpy.

A filter answers "certainly not in the set" or "probably in the set" with 18
bits a key and about one false positive in 65,536. Once built it never changes,
which suits sets that never change either.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QIII")
_GOLDEN = 0x9E3779B97F4A7C15


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _cells(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of every hash, in neighbouring segments."""
    start = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (start + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (start + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([start, second, third]).astype(np.int64)


def _prints(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint16)


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, cell that only this key still uses); None if keys remain."""
    n = cells.shape[1]
    users = np.bincount(cells.ravel(), minlength=size)
    total = np.bincount(cells.ravel(), weights=np.tile(np.arange(n), 3), minlength=size).astype(np.int64)
    rounds, left = [], n
    single = np.flatnonzero(users == 1)
    while single.size:
        keys, first = np.unique(total[single], return_index=True)
        rounds.append((keys, single[first]))
        touched = cells[:, keys].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(total, touched, np.tile(keys, 3))
        left -= keys.size
        touched = np.unique(touched)
        single = touched[users[touched] == 1]
    return rounds if left == 0 else None


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of keys (uint64, repeats allowed)."""
    keys = np.unique(np.asarray(keys, dtype=np.uint64))
    n = max(keys.size, 2)
    segment = 1 << max(2, int(np.floor(np.log(n) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, int(np.ceil(n * factor / segment)) - 2)
    size = (segments + 2) * segment
    seed = 0
    while True:
        seed = (seed + _GOLDEN) % (1 << 64)
        h = _mix(keys, seed)
        cells = _cells(h, segment, segments)
        rounds = _peel(cells, size)
        if rounds is not None:
            break
    table, prints = np.zeros(size, dtype=np.uint16), _prints(h)
    for chosen, cell in reversed(rounds):
        a, b, c = cells[:, chosen]
        table[cell] = prints[chosen] ^ table[a] ^ table[b] ^ table[c]
    return _HEADER.pack(seed, segment, segments, keys.size) + table.tobytes()


def contains(built: bytes, keys: np.ndarray) -> np.ndarray:
    """For every key, whether it may be in the set; never false for a member."""
    seed, segment, segments, n = _HEADER.unpack_from(built)
    if n == 0:
        return np.zeros(len(keys), dtype=bool)
    table = np.frombuffer(built, dtype=np.uint16, offset=_HEADER.size)
    h = _mix(np.asarray(keys, dtype=np.uint64), seed)
    a, b, c = _cells(h, segment, segments)
    return _prints(h) == table[a] ^ table[b] ^ table[c]
