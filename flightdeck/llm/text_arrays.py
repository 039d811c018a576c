"""Words, shingles and substrings of many texts at once, as numpy arrays.

A batch of texts is one array of UTF-8 bytes.  Prefix polynomial hashes make
the hash of any substring a subtraction and a product, so words and shingles
are hashed without a Python step for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Odd, so that it has an inverse modulo 2**64.
BASE = 0x5851F42D4C957F2D
# Hashes modulo 2**64 are equal for some long texts of a regular pattern, whatever the base.
# From this length on, a hash modulo a prime tells them apart.
LONG_BYTES = 256
PRIME, PRIME_BASE = (1 << 31) - 1, 0x2545F491

SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])
ASCII_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
NON_SPACE = np.array([b not in SPACE_BYTES for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype="uint64")
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers of the base, or of its inverse, kept for the sizes in use."""
    return _powers(pow(BASE, -1, 1 << 64) if inverse else BASE, 1 << max(21, int(size).bit_length()))[:size]


@lru_cache(maxsize=4)
def _prime_powers(base: int, size: int) -> np.ndarray:
    """Powers modulo ``PRIME``; ``size`` is a power of two."""
    powers, known = np.ones(size, dtype="uint64"), 1
    while known < size:
        powers[known : 2 * known] = powers[:known] * np.uint64(pow(base, known, PRIME)) % np.uint64(PRIME)
        known *= 2
    return powers


class TextChunk:
    """Consecutive texts of a batch: ``data`` holds their bytes, ``bounds`` their limits in it."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self._prefix: np.ndarray | None = None
        self._prime_prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hash of each substring; equal substrings have equal hashes wherever they are."""
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, dtype="uint64")
            np.cumsum(BYTE_VALUES[self.data] * powers(len(self.data)), out=self._prefix[1:])
        found = (self._prefix[ends] - self._prefix[starts]) * powers(len(self.data) + 1, inverse=True)[starts]
        long = np.flatnonzero(ends - starts >= LONG_BYTES)
        if len(long):
            found[long] ^= mix(self._prime_hashes(starts[long], ends[long]) + np.uint64(1))
        return found

    def _prime_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size, prime = 1 << len(self.data).bit_length(), np.uint64(PRIME)
        if self._prime_prefix is None:
            # Sums of values below 2**31 stay below 2**64 for any text that fits in memory.
            terms = (BYTE_VALUES[self.data] >> np.uint64(34)) * _prime_powers(PRIME_BASE, size)[: len(self.data)] % prime
            self._prime_prefix = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(terms)])
        inverse = _prime_powers(pow(PRIME_BASE, -1, PRIME), size)
        return (self._prime_prefix[ends] - self._prime_prefix[starts]) % prime * inverse[starts] % prime

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``member`` bytes, cut where texts meet."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = member
        edge = inside[1:] != inside[:-1]
        starts, ends = edge & inside[1:], edge & inside[:-1]
        cuts = self.bounds[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        starts[cuts] = ends[cuts] = True
        return np.flatnonzero(starts), np.flatnonzero(ends)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text, counted from 0 in this chunk, that each position lies in."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def per_text(self, owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        counts = np.bincount(owners, weights, minlength=len(self))
        return counts if weights is None else counts.astype("int64")

    def counts(self, member: np.ndarray) -> np.ndarray:
        """How many bytes of each text are ``member``."""
        total = np.zeros(len(member) + 1, dtype="int64")
        np.cumsum(member, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, together: int = 1) -> Iterator[TextChunk]:
    """Whole texts in chunks of about ``chunk_bytes``, every ``together`` of them in one chunk.

    Null texts are empty; longer texts stand alone.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype="int64")[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, dtype="uint8") if data else np.empty(0, dtype="uint8")
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1
        last = min(max(first + together, last - last % together), len(texts))
        yield TextChunk(first, content[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def shingles(words: np.ndarray, owners: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and the first word of each."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype="uint64"), np.empty(0, dtype="int64")
    first = np.flatnonzero(owners[: count] == owners[size - 1 :])
    total = np.zeros(count, dtype="uint64")
    for place in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[place : place + count]
    return mix(total[first]), first
