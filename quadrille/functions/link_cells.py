"""Executor-side Arrow routines for ``LinkMatrix``.

A *cell* stores the links from one tile to one block, sorted by target. ``lengths`` is the number of distinct links
per target, ``sources`` is each link's source index within its block, and ``n_links`` is each link's multiplicity.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINK_FIELDS = dict.fromkeys(["lengths", "sources", "n_links"], pa.binary())
_TOTAL_FIELDS = dict.fromkeys(["n_pages", "links_out", "links_in"], pa.int64())

BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "out_degrees": pa.binary(),
        **_TOTAL_FIELDS,
    }
)
CELL_SCHEMA = pa.schema(
    {"tile": pa.int32(), "block": pa.int32(), "targets": pa.binary(), **_LINK_FIELDS}
)
PARTIAL_SUM_SCHEMA = pa.schema(
    {"block": pa.int32(), "targets": pa.binary(), "sums": pa.binary()}
)
VECTOR_SCHEMA = pa.schema({"block": pa.int32(), "values": pa.list_(pa.float64())})


def describe_block(pages: pa.Table) -> pa.Table:
    """Aggregate a block's pages into a single row, with arrays sorted by page id."""
    pages = pages.sort_by("id")
    block = {
        "block": pages["block"][0].as_py(),
        "ids": pages["id"].to_numpy(),
        "out_degrees": _pack_uints(pages["out_degree"].to_numpy()),
        "n_pages": len(pages),
        "links_out": pc.sum(pages["out_degree"]).as_py(),
        "links_in": pc.sum(pages["in_degree"]).as_py(),
    }
    return pa.Table.from_pylist([block], BLOCK_SCHEMA)


def partition_into_cells(links: pa.Table, block: pa.Table, n_blocks: int) -> pa.Table:
    """Aggregate a tile's duplicate links and partition them by ``dst % n_blocks``. ``targets`` still holds raw ids."""
    if not len(links):
        return CELL_SCHEMA.empty_table()
    encoded = links["dst"].combine_chunks().dictionary_encode()
    ids = encoded.dictionary.to_numpy()
    order = np.lexsort((ids, ids % n_blocks))
    sources = pc.index_in(links["src"], block["ids"][0].values).to_numpy()
    pairs, pair_idx = np.unique(
        np.argsort(order)[encoded.indices.to_numpy()] << 32 | sources,
        return_inverse=True,
    )
    n_links = np.bincount(pair_idx, links["n_links"].to_numpy()).astype(np.int64)
    ids, offsets = ids[order], np.searchsorted(pairs >> 32, np.arange(len(ids) + 1))
    buckets, starts = np.unique(ids % n_blocks, return_index=True)
    cells = [
        {
            "tile": links["tile"][0].as_py(),
            "block": bucket,
            "targets": ids[start:stop].tobytes(),
            "lengths": _pack_uints(np.diff(offsets[start : stop + 1])),
            "sources": _pack_uints(pairs[offsets[start] : offsets[stop]] & 0xFFFFFFFF),
            "n_links": _pack_uints(n_links[offsets[start] : offsets[stop]]),
        }
        for bucket, start, stop in zip(
            buckets, starts, [*starts[1:], len(ids)], strict=True
        )
    ]
    return pa.Table.from_pylist(cells, CELL_SCHEMA)


def locate_targets(cells: pa.Table, blocks: pa.Table) -> pa.Table:
    """Split cells by target block, converting ``targets`` from ids to delta-encoded indices within that block."""
    resolved_cells = []
    input_cells = cells.to_pylist()
    for block, id_list in zip(blocks["block"].to_pylist(), blocks["ids"], strict=True):
        ids = id_list.values.to_numpy()
        for cell in input_cells:
            target_ids = np.frombuffer(cell["targets"], np.int64)
            lengths = _unpack_uints(cell["lengths"])
            idx = np.searchsorted(ids[:-1], target_ids)
            if (found := ids[idx] == target_ids).any():
                link_mask = np.repeat(found, lengths)
                links = {
                    name: _pack_uints(_unpack_uints(cell[name])[link_mask])
                    for name in ("sources", "n_links")
                }
                targets = {
                    "targets": _pack_uints(np.diff(idx[found], prepend=0)),
                    "lengths": _pack_uints(lengths[found]),
                }
                resolved_cells.append(
                    {"tile": cell["source_tile"], "block": block, **targets, **links}
                )
    return pa.Table.from_pylist(resolved_cells, CELL_SCHEMA)


def compute_partial_sums(
    tile_batches: Iterator[pa.RecordBatch], offset: float
) -> Iterator[pa.RecordBatch]:
    """Sum the contributions of each tile's ``values`` per target, for every cell of the tile.

    Adding ``offset`` makes small sums differ only in their low-order bytes. Bytes are grouped by significance
    (byte stream split), so shuffle compression removes the repeated high-order bytes.
    """
    for batch in tile_batches:
        for tile in batch.to_struct_array():
            value_per_link = tile["values"].values.to_numpy() / _unpack_uints(
                tile["out_degrees"].as_py()
            )
            # Emit an empty record so the tile's own block appears in the output even without incoming links.
            records = [
                {
                    "block": tile["block"].as_py(),
                    "targets": _pack_uints(np.empty(0, np.int64)),
                    "sums": b"",
                }
            ]
            for cell in tile["cells"].as_py():
                lengths = _unpack_uints(cell["lengths"])
                contributions = value_per_link.take(
                    _unpack_uints(cell["sources"])
                ) * _unpack_uints(cell["n_links"])
                sums = (
                    np.add.reduceat(contributions, np.cumsum(lengths) - lengths)
                    + offset
                )
                encoded_sums = sums.view(np.uint8).reshape(-1, 8).T.tobytes()
                records.append(
                    {
                        "block": cell["block"],
                        "targets": cell["targets"],
                        "sums": encoded_sums,
                    }
                )
            yield pa.RecordBatch.from_pylist(records, PARTIAL_SUM_SCHEMA)


def merge_partial_sums(
    partial_sums: pa.Table, block_sizes: Mapping[int, int], offset: float
) -> pa.Table:
    """Merge the output of ``compute_partial_sums`` for one block into per-page totals."""
    block = partial_sums["block"][0].as_py()
    totals = np.zeros(block_sizes[block])
    for targets, encoded_sums in zip(
        partial_sums["targets"], partial_sums["sums"], strict=True
    ):
        sums = np.column_stack(
            np.frombuffer(encoded_sums.as_py(), np.uint8).reshape(8, -1)
        ).view(np.float64)
        np.add.at(
            totals, np.cumsum(_unpack_uints(targets.as_py())), sums.ravel() - offset
        )
    return pa.Table.from_pylist([{"block": block, "values": totals}], VECTOR_SCHEMA)


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers in the smallest dtype that fits, with the item size as a trailing byte."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return downcast.tobytes() + bytes([downcast.itemsize])


def _unpack_uints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[-1]}", (len(data) - 1) // data[-1]).astype(
        np.int64
    )
