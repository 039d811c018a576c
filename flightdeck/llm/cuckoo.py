"""A cuckoo filter over 64-bit keys, with vectorised lookups, insertions and deletions."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_LOAD = 0.8
MAX_MOVES = 2000


class CuckooFilter:
    """Set membership with no false negatives and about one false positive in 8,000.

    Each key leaves a 16-bit fingerprint in one of two buckets, either of
    which follows from the other and the fingerprint, so that keys can be
    moved and deleted without being known.  Insert each key once.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 16
        while buckets * SLOTS * MAX_LOAD < len(keys):
            buckets *= 2
        while True:
            made = cls(np.zeros((buckets, SLOTS), dtype="uint16"))
            if made.insert(keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype="<u2").reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.astype("<u2").tobytes()

    def _homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = keys.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
        marks = ((mixed >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype("uint16")
        return marks, ((mixed >> np.uint64(8)) & np.uint64(len(self.table) - 1)).astype("int64")

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return buckets ^ (marks.astype("int64") * 0x5BD1E995 & len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._homes(keys)
        found = (self.table[buckets] == marks[:, None]).any(axis=1)
        return found | (self.table[self._other(buckets, marks)] == marks[:, None]).any(axis=1)

    def _replace(self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
        """In each bucket turn one slot holding ``old`` into ``new``; True where that was done.

        Works on one row per bucket; callers repeat for the others.
        """
        slots = self.table[buckets] == old[:, None]
        able = np.flatnonzero(slots.any(axis=1))
        _, first = np.unique(buckets[able], return_index=True)
        rows = able[first]
        self.table[buckets[rows], slots[rows].argmax(axis=1)] = new[rows]
        done = np.zeros(len(buckets), dtype=bool)
        done[rows] = True
        return done

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False when the table is too full, and must be rebuilt from its keys."""
        marks, buckets = self._homes(keys)
        for move in range(MAX_MOVES):
            for _ in range(2):
                left = ~self._replace(buckets, np.zeros_like(marks), marks)
                marks, buckets = marks[left], buckets[left]
                buckets = self._other(buckets, marks)
            if not len(marks):
                return True
            full = (self.table[buckets] != 0).all(axis=1)
            _, first = np.unique(buckets, return_index=True)
            rows = first[full[first]]
            slot = move % SLOTS
            evicted = self.table[buckets[rows], slot].copy()
            self.table[buckets[rows], slot] = marks[rows]
            marks[rows] = evicted
            buckets[rows] = self._other(buckets[rows], evicted)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted."""
        marks, buckets = self._homes(keys)
        while len(marks):
            before = len(marks)
            for _ in range(2):
                left = ~self._replace(buckets, marks, np.zeros_like(marks))
                marks, buckets = marks[left], buckets[left]
                buckets = self._other(buckets, marks)
            if len(marks) == before:
                raise KeyError("keys that are not in the filter")
