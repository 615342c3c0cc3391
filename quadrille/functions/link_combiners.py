"""Map-side combiners for graph jobs, which pre-aggregate each partition's links before a shuffle."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAR_SCHEMA = "src bigint, dst bigint, lot bigint"
REACH_SCHEMA = "id bigint, leader bigint, origin bigint"

Batches = Iterator[pa.RecordBatch]


def to_stars(batches: Batches, seed: int, max_links: int) -> Batches:
    """Replace ``src, dst`` links with star graphs that preserve connectivity, in chunks of about ``max_links``.

    Each node points to the node in its local connected component with the lowest ``lot``, a pseudo-random
    priority that depends only on the id and the seed.
    """
    # Multiplying by an odd number permutes the 64-bit integers, so priorities of distinct ids never collide.
    multiplier = np.random.default_rng(seed).integers(2**62, 2**63) | 1
    for links in _iter_link_chunks(batches, max_links):
        priorities, endpoints = np.unique(links * multiplier, return_inverse=True)
        ids = np.empty_like(priorities)
        ids[endpoints] = links
        parent = np.arange(len(ids))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch(
            {"src": ids, "dst": ids[parent], "lot": priorities[parent]}
        )


def local_reach(batches: Batches, max_links: int) -> Batches:
    """Find the minimum id reachable from each node (``leader``) and the minimum id that reaches it (``origin``).

    Runs label propagation within chunks of about ``max_links`` links. Each label update adds a shortcut link,
    which speeds up convergence.
    """
    for links in _iter_link_chunks(batches, max_links):
        ids, (sources, targets) = np.unique(links, return_inverse=True)
        min_descendants, min_ancestors = labels = np.tile(np.arange(len(ids)), (2, 1))
        while True:
            previous_labels = labels.copy()
            np.minimum.at(min_descendants, sources, min_descendants[targets])
            np.minimum.at(min_ancestors, targets, min_ancestors[sources])
            updated_sources, updated_targets = map(
                np.flatnonzero, labels != previous_labels
            )
            if not len(updated_sources) + len(updated_targets):
                break
            sources = np.concatenate(
                [sources, updated_sources, min_ancestors[updated_targets]]
            )
            targets = np.concatenate(
                [targets, min_descendants[updated_sources], updated_targets]
            )
        yield pa.record_batch(
            {"id": ids, "leader": ids[min_descendants], "origin": ids[min_ancestors]}
        )


def _iter_link_chunks(batches: Batches, max_links: int) -> Iterator[np.ndarray]:
    buffer, n_links = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()]))
        n_links += len(batch)
        if n_links >= max_links:
            yield np.hstack(buffer)
            buffer, n_links = [], 0
    if n_links:
        yield np.hstack(buffer)
