"""A cuckoo filter over 64-bit hashes, filled and queried with numpy."""

from __future__ import annotations

import numpy as np

from tendero.llm.words import mix

SLOTS = 4


class CuckooFilter:
    """A set of 64-bit hashes kept as 16-bit tags, from which hashes can be removed again.

    ``contains`` is never false for a hash that was added and not removed, and is true for
    another one with a probability of about 1 in 8000.  Only hashes that were added may be
    removed.
    """

    def __init__(self, capacity: int = 0, data: bytes | None = None):
        if data is None:
            buckets = 1 << max(1, int(np.ceil(np.log2(max(capacity, 1) / (0.9 * SLOTS)))))
            self.table = np.zeros((buckets, SLOTS), np.uint16)
        else:
            self.table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = (hashes >> np.uint64(32)) % np.uint64(65535) + np.uint64(1)
        return tags.astype(np.uint16), (mix(hashes) % np.uint64(len(self.table))).astype(np.int64)

    def _other(self, tags: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(tags.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, first = self._place(hashes)
        return ((self.table[first] == tags[:, None]).any(1)
                | (self.table[self._other(tags, first)] == tags[:, None]).any(1))

    def add(self, hashes: np.ndarray) -> bool:
        """Add distinct hashes; false if they don't fit, and the filter is then of no more use."""
        tags, buckets = self._place(hashes)
        for turn in range(500):
            if not len(tags):
                return True
            order = np.argsort(buckets, kind="stable")
            tags, buckets = tags[order], buckets[order]
            new = np.concatenate([[True], buckets[1:] != buckets[:-1]])
            rank = np.arange(len(tags)) - np.maximum.accumulate(np.where(new, np.arange(len(tags)), 0))
            free = self.table[buckets] == 0
            chosen = free & (np.cumsum(free, axis=1) == rank[:, None] + 1)
            fits = chosen.any(1)
            self.table[buckets[fits], chosen[fits].argmax(1)] = tags[fits]
            tags, buckets = tags[~fits], buckets[~fits]
            _, first = np.unique(buckets, return_index=True)
            evicts = np.zeros(len(tags), bool)
            evicts[first] = True
            at = buckets[evicts]
            moved = self.table[at, turn % SLOTS]
            self.table[at, turn % SLOTS] = tags[evicts]
            tags[evicts] = moved
            buckets = self._other(tags, buckets)
        return not len(tags)

    def remove(self, hashes: np.ndarray) -> None:
        """Remove distinct hashes that were added before."""
        tags, first = self._place(hashes)
        second = self._other(tags, first)
        while len(tags):
            pair = np.minimum(first, second) * 65536 + tags
            _, now = np.unique(pair, return_index=True)
            for buckets in (first, second):
                hit = self.table[buckets[now]] == tags[now][:, None]
                found = hit.any(1)
                self.table[buckets[now[found]], hit[found].argmax(1)] = 0
                now = now[~found]
            _, done = np.unique(pair, return_index=True)
            left = np.ones(len(tags), bool)
            left[done] = False
            tags, first, second = tags[left], first[left], second[left]
