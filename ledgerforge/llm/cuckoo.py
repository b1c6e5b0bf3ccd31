"""Cuckoo filters: compact sets of digests that allow deletion."""

from __future__ import annotations

import random

import numpy as np

BUCKET = 4
MOVES = 500
# Multiplier that spreads a tag over the buckets.
SPREAD = 0x5BD1E995


class CuckooFilter:
    """A set of 64-bit digests in buckets of four 16-bit tags, nearly always right about absence of others.

    ``holds`` is True for every digest added and not removed, and for about one
    in 8,000 others.  Tags find their other bucket by themselves, so they can
    be moved and removed without the digest.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells  # one row per bucket; 0: free
        self.mask = len(cells) - 1

    @classmethod
    def of(cls, digests: np.ndarray) -> CuckooFilter:
        """A filter that holds ``digests``, all different."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, len(digests)) / BUCKET / 0.85))))
        while True:
            made = cls(np.zeros((buckets, BUCKET), np.uint16))
            if made._add_all(digests):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, packed: bytes) -> CuckooFilter:
        return cls(np.frombuffer(packed, "<u2").reshape(-1, BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.cells.astype("<u2").tobytes()

    def _homes(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        digests = digests.view(np.uint64)
        tags = (digests >> np.uint64(48)).astype(np.int64) % 65535 + 1
        one = digests.astype(np.int64) & self.mask
        return tags, one, one ^ (tags * SPREAD & self.mask)

    def _add_all(self, digests: np.ndarray) -> bool:
        pick = random.Random(len(digests))
        cells, used = self.cells.tolist(), [0] * len(self.cells)
        for tag, one, two in zip(*(part.tolist() for part in self._homes(digests))):
            at = one if used[one] <= used[two] else two
            for _ in range(MOVES):
                if used[at] < BUCKET:
                    cells[at][used[at]] = tag
                    used[at] += 1
                    break
                slot = pick.randrange(BUCKET)
                cells[at][slot], tag = tag, cells[at][slot]
                at ^= tag * SPREAD & self.mask
            else:
                return False
        self.cells = np.array(cells, np.uint16)
        return True

    def holds(self, digests: np.ndarray) -> np.ndarray:
        tags, one, two = self._homes(digests)
        return ((self.cells[one] == tags[:, None]) | (self.cells[two] == tags[:, None])).any(1)

    def remove(self, digests: np.ndarray) -> None:
        """Take out digests that were added before."""
        for tag, one, two in zip(*(part.tolist() for part in self._homes(digests))):
            for at in (one, two):
                found = np.flatnonzero(self.cells[at] == tag)
                if len(found):
                    self.cells[at, found[0]] = 0
                    break
