"""Sorting of all suffixes of a byte string by external induced sorting.

Only the suffixes at which the text stops falling and starts to rise are sorted
directly. The order of all others follows from these in two scans, one up and one
down: when a suffix is met, the one that starts a byte earlier is put into the queue
of its first byte, where it is already in order. Tuples of a position and the length of
the common prefix with the tuple before it go through the queues, which move to disk
when they grow beyond a budget.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np

#: Text after the end that comparisons may read.
PAD = 256


class Queues:
    """A first-in first-out queue per byte value, partly on disk."""

    def __init__(self, held: int = 64_000_000):
        self._parts: list[list] = [[] for _ in range(256)]
        self._budget = held
        self._file = None

    def push(self, byte: int, at: np.ndarray, common: np.ndarray) -> None:
        if at.nbytes + common.nbytes <= self._budget:
            self._budget -= at.nbytes + common.nbytes
            self._parts[byte].append((at, common))
            return
        if self._file is None:
            self._file = tempfile.TemporaryFile()
        place = self._file.seek(0, 2)
        at.tofile(self._file)
        common.tofile(self._file)
        self._parts[byte].append((place, len(at)))

    def pop(self, byte: int) -> tuple[np.ndarray, np.ndarray]:
        parts, self._parts[byte] = self._parts[byte], []
        found = []
        for first, second in parts:
            if isinstance(second, int):
                self._file.seek(first)
                first, second = np.fromfile(self._file, np.int64, second), np.fromfile(self._file, np.uint8, second)
            else:
                self._budget += first.nbytes + second.nbytes
            found.append((first, second))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.uint8)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def range_minima(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The least of ``values[lo : hi + 1]`` for each pair."""
    out = np.empty(len(lo), values.dtype)
    size = hi - lo + 1
    level = np.frexp(size)[1] - 1
    table, width = values, 1
    for k in range(int(level.max(initial=0)) + 1):
        if k:
            table = np.minimum(table[:-width], table[width:])
            width *= 2
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(table[lo[here]], table[hi[here] - width + 1])
    return out


class SuffixSorter:
    """Sorts suffixes by their first ``depth`` bytes at least; ties beyond that are in any order."""

    def __init__(self, text: bytes, depth: int, held: int = 64_000_000):
        self.size = len(text)
        self.depth = depth
        padded = text + bytes(depth + PAD)
        self.bytes = np.frombuffer(padded, np.uint8)
        self._words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        self._held = held

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes, at most ``depth``."""
        out = np.full(len(a), self.depth, np.int64)
        left = np.arange(len(a))
        for k in range(0, self.depth, 8):
            x = self._words[a[left] + k].astype(np.uint64) ^ self._words[b[left] + k].astype(np.uint64)
            apart = np.flatnonzero(x)
            out[left[apart]] = k + sum((x[apart] >> np.uint64(s)) == 0 for s in range(56, -1, -8))
            left = left[x == 0]
            if not len(left):
                break
        return np.minimum(out, self.depth).astype(np.uint8)

    def _seeds(self) -> np.ndarray:
        """Sorted suffixes that rise while the one before them falls."""
        text, n = self.bytes[: self.size], self.size
        change = np.flatnonzero(text[1:] != text[:-1])
        rising = np.zeros(n, bool)  # the last suffix falls to the end
        if len(change):
            where = np.searchsorted(change, np.arange(change[-1] + 1))
            rising[: change[-1] + 1] = (text[change] < text[change + 1])[where]
        at = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
        at = at[np.argsort(self._words[at].astype(np.uint64), kind="stable")]
        # Suffixes that agree so far are sorted on by the next eight bytes.
        tied = np.arange(len(at))
        for k in range(8, self.depth + 8, 8):
            same = self._words[at[tied[1:]] + k - 8] == self._words[at[tied[:-1]] + k - 8]
            same &= np.diff(tied) == 1
            if k > 8:
                same &= group[1:] == group[:-1]
            kept = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(tied) else np.zeros(0, bool)
            group = np.cumsum(~np.concatenate([[False], same]))[kept] if len(tied) else tied
            tied = tied[kept]
            if not len(tied):
                break
            order = np.lexsort((self._words[at[tied] + k].astype(np.uint64), group))
            at[tied] = at[tied[order]]
        return at

    def _induce(self, queues: Queues, since: np.ndarray, at: np.ndarray, common: np.ndarray, takes: Callable[[np.ndarray], np.ndarray]) -> None:
        """Queues the suffixes one byte before ``at`` whose first byte ``takes`` accepts.

        ``common`` is each suffix's common prefix with the one scanned before it, and
        ``since`` the least such value since a byte's queue got its last tuple.
        """
        if not len(at):
            return
        before = self.bytes[at - 1]
        chosen = np.flatnonzero((at > 0) & takes(before))
        order = chosen[np.argsort(before[chosen], kind="stable")]
        byte = before[order]
        first = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]])) if len(byte) else np.empty(0, np.int64)
        lo = np.empty_like(order)
        lo[1:] = order[:-1] + 1
        lo[first] = 0
        least = range_minima(common, lo, order)
        least[first] = np.minimum(least[first], since[byte[first]])
        np.minimum(since, common.min(), out=since)
        ends = np.append(first[1:], len(order))
        tails = np.minimum.accumulate(common[::-1])[::-1]
        for lo_, hi in zip(first.tolist(), ends.tolist()):
            b, last = int(byte[lo_]), int(order[hi - 1])
            since[b] = tails[last + 1] if last + 1 < len(at) else self.depth
            queues.push(b, at[order[lo_:hi]] - 1, np.minimum(least[lo_:hi], self.depth - 1) + np.uint8(1))

    def _one(self, a: int, b: int) -> np.uint8:
        return self.common(np.array([a]), np.array([b]))[0]

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, and each one's common prefix with the one before it, at most ``depth``."""
        if not self.size:
            return np.empty(0, np.int64), np.empty(0, np.uint8)
        seeds = self._seeds()
        shared = np.zeros(len(seeds), np.uint8)
        shared[1:] = self.common(seeds[1:], seeds[:-1])
        bounds = np.searchsorted(self.bytes[seeds], np.arange(257))
        falling: list[tuple[np.ndarray, np.ndarray]] = []
        queues, since = Queues(self._held), np.zeros(256, np.uint8)
        end = int(self.bytes[self.size - 1])
        queues.push(end, np.array([self.size - 1]), np.zeros(1, np.uint8))
        since[end] = self.depth
        for b in range(256):
            done = []
            while len((block := queues.pop(b))[0]):
                if not done:
                    block[1][0] = 0
                done.append(block)
                self._induce(queues, since, *block, lambda x: x >= b)
            falling.append(tuple(np.concatenate(x) for x in zip(*done)) if done else (seeds[:0], shared[:0]))
            at, common = seeds[bounds[b] : bounds[b + 1]], shared[bounds[b] : bounds[b + 1]].copy()
            if len(at):
                common[0] = self._one(falling[b][0][-1], at[0]) if done else 0
                self._induce(queues, since, at, common, lambda x: x > b)
        parts = []
        queues, since = Queues(self._held), np.zeros(256, np.uint8)
        for b in range(255, -1, -1):
            done = []
            while len((block := queues.pop(b))[0]):
                if not done:
                    block[1][0] = 0
                done.append(block)
                self._induce(queues, since, *block, lambda x: x <= b)
            at, common = falling[b]
            falling[b] = None
            if done:
                rising, with_next = (np.concatenate(x)[::-1] for x in zip(*done))
                seam = self._one(at[-1], rising[0]) if len(at) else np.uint8(0)
                parts.append((rising, np.concatenate([[seam], with_next[:-1]]).astype(np.uint8)))
            if len(at):
                down = np.concatenate([[seam if done else 0], common[:0:-1]]).astype(np.uint8)
                self._induce(queues, since, at[::-1], down, lambda x: x < b)
                parts.append((at, common))
        return tuple(np.concatenate(x) for x in zip(*parts[::-1]))
