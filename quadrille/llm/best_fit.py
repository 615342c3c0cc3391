"""Variable-sized best-fit bin packing within a single task (based on Friesen and Langston, 1986)."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Packing(NamedTuple):
    """Packing result: each item's bin index and offset within that bin, and each bin's capacity."""

    bins: list[int]
    positions: list[int]
    capacities: list[int]


def pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack items into bins. ``lengths`` should be sorted descending, and ``costs`` maps bin capacity to cost.

    Each item goes into the open bin with the least free space that fits it. If none fits, a new bin is opened with
    the capacity that has the lowest cost per token, counting only as many tokens as remain to be packed. Finally,
    each bin is resized to the cheapest capacity that fits its load.
    """
    bins, positions, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining = sum(lengths)
    for length in lengths:
        if (best_fit_index := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = min(
                (cost / min(size, remaining), size)
                for size, cost in costs.items()
                if size >= length
            )[1]
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += length
        remaining -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [
        min((cost, size) for size, cost in costs.items() if size >= load)[1]
        for load in loads
    ]
    return Packing(bins, positions, capacities)
