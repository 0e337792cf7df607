"""A tree of bitmaps over token sets, and the search for similar sets in it.

A leaf holds one set: its size and a bitmap with a bit for each token's hash.
A node above holds the OR of the bitmaps below it and the range of their
sizes.  Two sets under nodes X and Y can't share more tokens than X and Y
share bits, plus the tokens that shared a bit within one set.  Where that is
too little for the wanted similarity, the whole pair of nodes is skipped.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16


class SignatureTree:
    """Levels of nodes over sorted arrays of distinct 64-bit tokens, leaves first."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        size = np.array([len(tokens) for tokens in sets], np.int64)
        # The mean size sets the width, so all bitmaps take a byte for each token at most, or 32 for each set.
        power = int(np.clip(np.ceil(np.log2(4 * size.mean())), 8, 16))
        packed = np.empty((len(sets), (1 << power) // 8), np.uint8)
        for leaf, tokens in enumerate(sets):
            marks = np.zeros(1 << power, bool)
            marks[(tokens & np.uint64((1 << power) - 1)).astype(np.int64)] = True
            packed[leaf] = np.packbits(marks)
        bits = packed.view(np.uint64)
        shared = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, size, size, shared)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, shared = self.levels[-1]
            starts = np.arange(0, len(bits), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(shared, starts)))

    def possible(self, level: int, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
        """Pairs ``(i, j)`` of nodes that may hold sets with a Jaccard of ``percent`` or more."""
        bits, least, most, shared = self.levels[level]
        common = np.bitwise_count(bits[left, None] & bits[None, right]).sum(axis=2, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(shared[left, None], shared[None, right]),
                             np.minimum(most[left, None], most[None, right]))
        fits = (100 + percent) * overlap >= percent * (least[left, None] + least[None, right])
        rows, columns = np.nonzero(fits)
        return np.stack([left[rows], right[columns]], axis=1)

    def _children(self, level: int, node: int) -> np.ndarray:
        return np.arange(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1][0])))

    def link(self, percent: int, labels: np.ndarray, side: np.ndarray | None = None) -> np.ndarray:
        """Give linked leaves the same, smallest label.

        Descends from pairs of nodes to pairs of leaves, those within one
        node first.  Pairs whose leaves already have one label are skipped:
        their links can't change the outcome.  With ``side``, only leaves on
        different sides are compared.
        """
        labels = labels.copy()
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, one, two = stack.pop()
            if level == 0:
                if labels[one] != labels[two] and (side is None or side[one] != side[two]) \
                        and similar(self.sets[one], self.sets[two], percent):
                    low, high = sorted((labels[one], labels[two]))
                    labels[labels == high] = low
                continue
            width = FAN_OUT ** level
            own = labels[one * width:(one + 1) * width], labels[two * width:(two + 1) * width]
            if (own[0] == own[0][0]).all() and (own[1] == own[0][0]).all():
                continue
            pairs = self.possible(level - 1, self._children(level, one), self._children(level, two), percent)
            if one == two:
                pairs = pairs[pairs[:, 0] <= pairs[:, 1]]
            pairs = pairs[np.argsort(pairs[:, 0] == pairs[:, 1], kind="stable")]  # popped from the end
            if level == 1:
                pairs = pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]]
            stack += [(level - 1, int(a), int(b)) for a, b in pairs]
        return labels


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection is at least ``percent`` * union, in whole numbers."""
    both = len(one) + len(two)
    if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
        return False
    merged = np.concatenate([one, two])
    merged.sort(kind="stable")
    shared = int((merged[1:] == merged[:-1]).sum())
    return 100 * shared >= percent * (both - shared)
