"""Array helpers for passage removal: per-block window deduplication, per-shard count-min sketches and grouping."""

import numpy as np
import pyarrow as pa

from quadrille.llm.batches import concat_ranges, split_words, window_hashes

CELLS_PER_WINDOW = 4

# One odd multiplier for each row of the count-min sketch.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_WORDS_IN_CACHE = 1 << 14


class BlockWindows:
    """The distinct word windows in a block of texts, sorted by shard and first occurrence. Offsets span all texts.

    For each window, ``high`` and ``low`` hold the digest halves, ``counts`` the occurrence count and
    ``first_starts`` the first word offset. Consecutive ``shard_bounds`` delimit the windows of each of ``shards``.
    """

    def __init__(self, texts: pa.Array, length: int, shards: int):
        words = split_words(texts)
        self._length = length
        self.word_bounds = words.bounds
        self._starts = concat_ranges(
            words.bounds[:-1], (np.diff(words.bounds) - length + 1).clip(0)
        )
        high, low = (
            _digest_half(half, words.codes, length)[self._starts]
            for half in words.hashes().T.copy()
        )
        first_indices, counts = group_digests(high, low)
        counts_by_index = np.zeros(len(high), np.int32)
        counts_by_index[first_indices] = counts
        sort_keys = np.sort(
            _scale_hashes(high[first_indices] >> np.uint64(32), shards) << 32
            | first_indices
        )
        shard_ids = sort_keys >> 32
        first_indices = sort_keys & 0xFFFFFFFF
        self.high = high[first_indices]
        self.low = low[first_indices]
        self.counts, self.first_starts = (
            counts_by_index[first_indices],
            self._starts[first_indices],
        )
        self.shard_bounds = np.flatnonzero(
            np.diff(shard_ids, prepend=-1, append=shards)
        )
        self.shards = shard_ids[self.shard_bounds[:-1]]

    def covered_by_all_but(
        self, excluded_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge all non-excluded windows into maximal spans within each text, and return their starts and stops."""
        is_duplicate = np.zeros(self.word_bounds[-1], bool)
        is_duplicate[self._starts], is_duplicate[excluded_starts] = True, False
        starts = np.flatnonzero(is_duplicate)
        text_ids = np.searchsorted(self.word_bounds, starts, "right")
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self._length) | (np.diff(text_ids) > 0)
        return starts[is_boundary[:-1]], starts[is_boundary[1:]] + self._length


def group_digests(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the occurrence count of each distinct 128-bit digest."""
    order = np.argsort(high)
    sorted_high, sorted_low = high[order], low[order]
    if (
        (sorted_high[1:] == sorted_high[:-1]) & (sorted_low[1:] != sorted_low[:-1])
    ).any():
        order = np.lexsort([low, high])
        sorted_low = low[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (sorted_high[1:] != sorted_high[:-1]) | (
        sorted_low[1:] != sorted_low[:-1]
    )
    group_starts = np.flatnonzero(is_group_start)
    return np.minimum.reduceat(order, group_starts), np.diff(
        group_starts, append=len(order)
    )


def count_min_estimates(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge sparse count-min sketches and return each entry's estimated count, capped at 2.

    Each entry adds its count to one counter per row, selected by its 32-bit ``cells`` value.
    """
    width = max(1, int(CELLS_PER_WINDOW * len(cells)))
    estimates = np.full(len(cells), 2, np.uint32)
    counts = counts.astype(np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        columns = _scale_hashes(cells * np.uint32(multiplier), width)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, columns, counts)
        np.minimum(estimates, counters[columns], out=estimates)
    return estimates


def _digest_half(word_hashes: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    starts = range(0, max(len(codes), 1), _WORDS_IN_CACHE)
    chunks = (
        word_hashes[codes[start : start + _WORDS_IN_CACHE + length - 1]]
        for start in starts
    )
    return np.concatenate([window_hashes(chunk, length) for chunk in chunks])


def _scale_hashes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 32-bit hashes uniformly to the range ``[0, n_buckets)``."""
    return (hashes * np.uint64(n_buckets) >> np.uint64(32)).view(np.int64)
