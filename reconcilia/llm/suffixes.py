"""Suffix arrays by induced sorting, in numpy.

A suffix is S-type if it is smaller than the next one and L-type otherwise; an
S-type suffix after an L-type one is a leftmost-S suffix. Once these are sorted,
two sweeps over the buckets of first bytes put all others in order, each from its
neighbour. The leftmost-S substrings are sorted by the same two sweeps, and where
some are equal, their names form a shorter text whose suffixes are sorted by
doubling.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _deal(at: np.ndarray, data: np.ndarray, to: list[list[np.ndarray]], wanted: Callable) -> None:
    """Hand the suffixes before ``at`` to the buckets of their first bytes."""
    before = at[at > 0] - 1
    first = data[before]
    chosen = wanted(first)
    before, first = before[chosen], first[chosen]
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    cuts = np.flatnonzero(np.diff(first)) + 1
    for part in np.split(before, cuts) if len(before) else []:
        to[data[part[0]]].append(part)


def _with_runs(parts: list[np.ndarray], data: np.ndarray, byte: int) -> np.ndarray:
    """A bucket's suffixes and those that precede them with the same byte."""
    now = np.concatenate([np.zeros(0, np.int64), *parts])
    found = [now]
    while len(now):
        now = now[now > 0] - 1
        now = now[data[now] == byte]
        found.append(now)
    return np.concatenate(found)


def _induce(data: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes from the leftmost-S ones, which come in order within the
    bucket of their first byte."""
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(256)]
    own = np.split(leftmost, np.searchsorted(data[leftmost], np.arange(1, 256)))
    larger[data[-1]].append(np.array([len(data) - 1]))
    for byte in range(256):
        larger[byte] = [_with_runs(larger[byte], data, byte)]
        _deal(larger[byte][0], data, larger, lambda first: first > byte)
        _deal(own[byte], data, larger, lambda first: first > byte)
    out = []
    for byte in range(255, -1, -1):
        last = _with_runs(smaller[byte], data, byte)
        _deal(last, data, smaller, lambda first: first < byte)
        _deal(larger[byte][0][::-1], data, smaller, lambda first: first < byte)
        out += [last[::-1], larger[byte][0]]
    return np.concatenate(out[::-1])


def suffix_array(data: np.ndarray, depth: int, spans: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The suffixes of ``data`` (bytes) in order of their first ``depth`` bytes.

    ``spans`` gives hashes of the byte strings between two lists of positions.
    """
    n = len(data)
    if n < 2:
        return np.arange(n)
    step = np.append(np.sign(np.diff(data.astype(np.int16))), -1)  # the end is smaller than any byte
    place = np.where(step != 0, np.arange(n), n)
    rises = step[np.minimum.accumulate(place[::-1])[::-1]] > 0
    leftmost = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    if not len(leftmost):
        return _induce(data, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    by_byte = leftmost[np.argsort(data[leftmost], kind="stable")]
    order = _induce(data, by_byte)
    order = order[is_leftmost[order]]

    # Names in text order: equal leftmost-S substrings have equal names.
    ends = np.append(leftmost[1:] + 1, n)
    place = np.searchsorted(leftmost, order)
    text = spans(order, ends[place]) + (ends[place] - order).astype(np.uint64)
    names = np.empty(len(leftmost), np.int64)
    names[place] = np.concatenate([[0], np.cumsum(text[1:] != text[:-1])])
    covered = 1
    while covered < depth and names.max() < len(names) - 1:
        after = np.append(names[covered:] + 1, np.zeros(min(covered, len(names)), np.int64))
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        covered *= 2
    return _induce(data, leftmost[np.argsort(names, kind="stable")])


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, in text order, how many bytes it shares with the one before
    it in ``order``, up to ``depth``.

    Bytes are compared eight at a time; only suffixes that agree so far go on.
    """
    n = len(data)
    before = np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    eights = np.lib.stride_tricks.as_strided(np.append(data, np.zeros(depth + 8, np.uint8)), (n + depth, 8), (1, 1)).view("<u8")[:, 0]
    shared = np.full(n, depth)
    equal = np.arange(n)
    for done in range(0, depth, 8):
        differ = eights[np.minimum(equal + done, n)] ^ eights[np.minimum(before[equal] + done, n)]
        ends = differ != 0
        lowest = differ[ends] & (~differ[ends] + np.uint64(1))
        shared[equal[ends]] = done + np.log2(lowest.astype(float)).astype(np.int64) // 8
        equal = equal[~ends]
    shared = np.minimum(np.minimum(shared, depth), n - np.maximum(np.arange(n), before))
    shared[order[:1]] = 0
    return shared
