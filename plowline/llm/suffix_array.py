"""Suffix arrays by two-stage sorting, to a fixed depth."""

from __future__ import annotations

import numpy as np


def _eights(data: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    value = padded.astype(np.uint64)
    for width in (1, 2, 4):
        value = (value[:-width] << np.uint64(8 * width)) | value[width:]
    return value


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of what follows them, ``depth`` bytes at least.

    Only suffixes that are not larger than the one after them, as their first two
    bytes tell, are sorted.  Every other suffix begins with a larger byte than the one after it,
    which is thus in an earlier bucket: going through the buckets in order and
    stepping back one byte from each suffix puts the rest in place.
    """
    after = np.append(data[1:], np.uint8(0))
    rising = np.flatnonzero(data <= after)
    eights = _eights(data, depth)
    order = rising[np.lexsort([eights[rising + at] for at in range(8 * ((depth - 1) // 8), -1, -8)])]
    edges = np.searchsorted(data[order], np.arange(257))
    fallen: list[list[np.ndarray]] = [[] for _ in range(256)]
    # The end of the data acts as a smallest byte: the last suffix steps back from it first.
    if len(data) and data[-1] > 0:
        fallen[data[-1]].append(np.array([len(data) - 1]))
    result = []
    for byte in range(256):
        bucket = np.concatenate([*fallen[byte], order[edges[byte] : edges[byte + 1]]])
        fallen[byte].clear()
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        place = np.argsort(first, kind="stable")
        before, first = before[place], first[place]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            fallen[data[part[0]]].append(part)
    return np.concatenate(result).astype(np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix of the array has in common with the one before it, ``depth`` at most."""
    eights = _eights(data, depth)
    length = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for at in range(0, depth, 8):
        differ = eights[order[open_] + at] ^ eights[order[open_ - 1] + at]
        length[open_] += 8
        last = differ != 0
        ended, differ = open_[last], differ[last]
        for width in range(1, 9):
            length[ended] -= differ >> np.uint64(64 - 8 * width) != 0
        open_ = open_[~last]
    return np.minimum(length, depth)
