"""A tree index over Gray-ordered 64-bit fingerprints for Hamming distance search.

Adjacent fingerprints in Gray order share many bits. Each node stores the bits common to its whole subtree,
excluding those already stored by an ancestor (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_PER_BATCH = 1 << 16
_ALL_BITS = ~np.uint64(0)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class _Level(NamedTuple):
    """One tree level, with one array entry per node.

    ``shared`` masks the bits common to a node's fingerprints, ``own`` masks the subset not inherited from its
    parent, and ``pattern`` holds the bit values.
    """

    shared: np.ndarray
    own: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray
    has_second_child: np.ndarray


class GrayIndex:
    """Index over a non-empty block of fingerprints. Each node splits on the first bit where its Gray ranks differ."""

    def __init__(self, fingerprints: np.ndarray):
        ranks = np.unique(gray_rank(fingerprints))
        codes = ranks ^ (ranks >> np.uint64(1))
        self.levels: list[_Level] = []
        starts = np.zeros(1, np.intp)
        inherited = np.zeros(1, np.uint64)
        while not self.levels or self.levels[-1].has_second_child.any():
            pattern = np.bitwise_and.reduceat(codes, starts)
            shared = ~(pattern ^ np.bitwise_or.reduceat(codes, starts))
            is_split = shared != _ALL_BITS
            first_child = np.cumsum(1 + is_split) - (1 + is_split)
            self.levels.append(
                _Level(shared, shared & ~inherited, pattern, first_child, is_split)
            )
            split_ranks = ranks[starts[is_split]] | _mask_below_highest_bit(
                ~shared[is_split]
            )
            starts = np.sort(
                np.concatenate([starts, np.searchsorted(ranks, split_ranks, "right")])
            )
            inherited = np.repeat(shared, 1 + is_split)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs of distinct fingerprints within Hamming distance ``max_distance``, in bounded batches.

        Traverses pairs of nodes, accumulating the distance over bits as they become fixed in both. Once the
        distance exceeds ``max_distance``, all pairs from the two subtrees are pruned.
        """
        root = np.zeros(1, np.intp)
        stack = [(0, root, root, np.zeros(1, np.uint8))]
        while stack:
            depth, left, right, distances = stack.pop()
            level = self.levels[depth]
            fixed_bits = level.shared[left] & level.shared[right]
            new_bits = fixed_bits & (level.own[left] | level.own[right])
            distances = distances + np.bitwise_count(
                (level.pattern[left] ^ level.pattern[right]) & new_bits
            )
            within_distance = distances <= max_distance
            are_leaves = fixed_bits == _ALL_BITS
            if (is_match := within_distance & are_leaves & (left != right)).any():
                yield level.pattern[left[is_match]], level.pattern[right[is_match]]
            candidates = np.flatnonzero(within_distance & ~are_leaves)
            children = _child_pairs(
                level, left[candidates], right[candidates], distances[candidates]
            )
            for start in range(0, len(children[0]), _PAIRS_PER_BATCH):
                stack.append(
                    (
                        depth + 1,
                        *(
                            column[start : start + _PAIRS_PER_BATCH]
                            for column in children
                        ),
                    )
                )


def _child_pairs(
    level: _Level, left: np.ndarray, right: np.ndarray, distances: np.ndarray
) -> list[np.ndarray]:
    """Expand node pairs into child pairs, skipping the symmetric duplicate when a node is paired with itself."""
    first_left = level.first_child[left]
    first_right = level.first_child[right]
    left_is_split = level.has_second_child[left]
    right_is_split = level.has_second_child[right]
    cases = [
        (0, 1, right_is_split),
        (1, 0, left_is_split & (left != right)),
        (1, 1, left_is_split & right_is_split),
    ]
    pairs = [(first_left, first_right, distances)]
    for left_offset, right_offset, exists in cases:
        indices = np.flatnonzero(exists)
        pairs.append(
            (
                first_left[indices] + left_offset,
                first_right[indices] + right_offset,
                distances[indices],
            )
        )
    return [np.concatenate(column) for column in zip(*pairs, strict=True)]


def _mask_below_highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> np.uint64(shift))
    return values >> np.uint64(1)
