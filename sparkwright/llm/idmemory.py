"""A fixed-size memory of the token ids of text pieces."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from sparkwright.llm.bytetext import U64


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and sizes, one after the other."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class IdMemory:
    """Ids of pieces by their hashes, for pieces of at most ``most`` ids.

    Each piece has the one place that its hash says, and a later piece takes the place over. So the
    memory never grows, and frequent pieces come back soon after they were lost.
    """

    def __init__(self, bits: int = 19, most: int = 8):
        self.bits, self.most = bits, most
        self.hashes, self.sizes = np.zeros(1 << bits, U64), np.zeros(1 << bits, np.uint8)
        self.ids = np.zeros(most << bits, np.uint32)

    def __call__(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces with these hashes, and how many each has.

        ``encode`` gives the same for the positions of pieces that are not remembered, each once.
        """
        place = (hashes >> U64(64 - self.bits)).astype(np.int64)
        known = self.hashes[place] == hashes
        old, new = np.flatnonzero(known), np.flatnonzero(~known)
        _, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        fresh, lengths = encode(new[example])
        first = np.cumsum(lengths) - lengths
        sizes = np.zeros(len(hashes), np.int64)
        sizes[old], sizes[new] = self.sizes[place[old]], lengths[which]
        ids = np.zeros(sizes.sum(), np.uint32)
        ids[np.repeat(known, sizes)] = gathered(self.ids, place[old] * self.most, sizes[old])
        ids[np.repeat(~known, sizes)] = gathered(fresh, first[which], sizes[new])

        taken, kept = np.unique(place[new[example]], return_index=True)
        taken, kept = taken[lengths[kept] <= self.most], kept[lengths[kept] <= self.most]
        self.hashes[taken], self.sizes[taken] = hashes[new[example[kept]]], lengths[kept]
        for k in range(self.most):
            more = lengths[kept] > k
            self.ids[taken[more] * self.most + k] = fresh[first[kept[more]] + k]
        return ids, sizes
