"""Substring deduplication: remove every word in a window of words that already occurred earlier in the corpus.

Documents are hash-partitioned into blocks once, and windows into shards. Blocks then query the shards in two rounds:

1. Find candidate duplicates. Each block sends its count-min sketch (Cormode and Muthukrishnan, 2005), and each
   shard merges its part of all sketches. The sketch never underestimates, so there are no false negatives.
2. Check which candidates occurred first in another block. Only candidates are grouped, by a 128-bit digest.

The merged sketch grows with the corpus and is never collected or broadcast. Requests and responses are shuffled as
one array per block and shard, and responses are boolean flags in request order. A block queries each distinct
window once, which limits skew: even a passage in a third of all documents adds only one entry per block to its shard.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    to_list_array,
    word_offsets,
)
from quadrille.llm.window_groups import BlockWindows, count_min_estimates, group_digests
from quadrille.session import get_shuffle_partitions

_MIN_PARTITION_BYTES = 1 << 18
_ROW_BYTES = 64
_BLOCK_SHARD_FIELDS = "block int, shard int"
_SKETCH_SCHEMA = f"{_BLOCK_SHARD_FIELDS}, cells array<int>, counts array<byte>"
_CANDIDATE_SCHEMA = f"{_BLOCK_SHARD_FIELDS}, asked array<boolean>, high array<long>, low array<long>, ranks array<long>"
_FLAG_SCHEMA = f"{_BLOCK_SHARD_FIELDS}, flags array<boolean>"
_TRIMMED_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, stop: long>>, copies int
"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 6 << 20,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and removed ``spans``.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are removed if it
    is part of ``window`` consecutive words that also start earlier, in the same document or one with a smaller
    ``doc_id``. Windows are matched on the original input. Spans are 0-based word ranges ``[start, stop)``.

    Null texts stay null. Null ids sort last, and different texts with the same id are ordered arbitrarily. Rows
    with the same id and text count as one document, and each gets its result. Other columns are ignored.

    ``block_bytes`` and ``shard_bytes`` set the amount of text per block and per shard. A task needs about twenty
    times as much memory. For a large corpus, raise them as far as memory allows to keep the shuffled arrays long.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = (
        texts_df.agg(
            F.expr(f"sum(nvl(octet_length(text), 0) + {_ROW_BYTES}L)")
        ).first()[0]
        or 1
    )
    n_tasks = min(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_bytes / _MIN_PARTITION_BYTES),
    )
    layout = _Layout(window, max(n_tasks, math.ceil(total_bytes / shard_bytes)))
    block_id = F.pmod(
        F.xxhash64("doc_id", "text"), max(n_tasks, math.ceil(total_bytes / block_bytes))
    ).cast("int")
    partitioned_df = texts_df.withColumn("block", block_id).repartition("block")
    blocks = (
        partitioned_df.groupBy("block", "doc_id", "text")
        .agg(F.count("*").alias("copies"))
        .groupBy("block")
    )

    def sketch_block(block: pa.Table) -> pa.Table:
        return _build_sketch(block, layout)

    sketches_df = blocks.applyInArrow(sketch_block, _SKETCH_SCHEMA)
    candidate_flags = (
        sketches_df.groupBy("shard")
        .applyInArrow(_merge_sketches, _FLAG_SCHEMA)
        .groupBy("block")
    )
    candidates_df = blocks.cogroup(candidate_flags).applyInArrow(
        lambda block, responses: _find_candidates(block, responses, layout),
        _CANDIDATE_SCHEMA,
    )
    duplicate_flags = (
        candidates_df.groupBy("shard")
        .applyInArrow(_flag_duplicates, _FLAG_SCHEMA)
        .groupBy("block")
    )
    trimmed_df = blocks.cogroup(duplicate_flags).applyInArrow(
        lambda block, responses: _trim_block(block, responses, layout), _TRIMMED_SCHEMA
    )
    return trimmed_df.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop("copies")


class _Layout(NamedTuple):
    window: int
    shards: int


def _build_sketch(block: pa.Table, layout: _Layout) -> pa.Table:
    """Build a block's count-min sketch. It is sparse, so only non-zero cells are stored. Counts are capped at 2."""
    block, windows = _build_ordered_windows(block, layout)
    cells = windows.low.astype(np.uint32).view(np.int32)
    counts = windows.counts.clip(max=2).astype(np.int8)
    list_columns = {
        "cells": to_list_array(cells, windows.shard_bounds),
        "counts": to_list_array(counts, windows.shard_bounds),
    }
    return pa.table(_block_shard_columns(block, windows) | list_columns)


def _merge_sketches(parts: pa.Table) -> pa.Table:
    estimates = count_min_estimates(
        _flatten_lists(parts["cells"]).view(np.uint32), _flatten_lists(parts["counts"])
    )
    return _answer(parts, "cells", estimates > 1)


def _find_candidates(block: pa.Table, responses: pa.Table, layout: _Layout) -> pa.Table:
    """Return each candidate window's digest and the id of the first document in the block that contains it."""
    block, windows = _build_ordered_windows(block, layout)
    is_candidate = _concat_flags(responses)
    candidate_indices = np.flatnonzero(is_candidate)
    doc_indices = (
        np.searchsorted(
            windows.word_bounds, windows.first_starts[candidate_indices], "right"
        )
        - 1
    )
    ranks = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[doc_indices]
    fields = {
        "high": windows.high[candidate_indices].view(np.int64),
        "low": windows.low[candidate_indices].view(np.int64),
        "ranks": ranks,
    }
    bounds = np.searchsorted(candidate_indices, windows.shard_bounds)
    list_columns = {
        name: to_list_array(values, bounds) for name, values in fields.items()
    }
    return pa.table(
        _block_shard_columns(block, windows)
        | {"asked": to_list_array(is_candidate, windows.shard_bounds)}
        | list_columns
    )


def _flag_duplicates(suspects: pa.Table) -> pa.Table:
    """Flag all but the earliest candidate per digest. Sketch false positives are unique, so they are not flagged."""
    suspects = suspects.sort_by("block")
    rank_order = np.argsort(_flatten_lists(suspects["ranks"]), kind="stable")
    first_indices, _ = group_digests(
        _flatten_lists(suspects["high"])[rank_order],
        _flatten_lists(suspects["low"])[rank_order],
    )
    flags = _flatten_lists(suspects["asked"]).astype(bool)
    flags[np.flatnonzero(flags)[rank_order[first_indices]]] = False
    return _answer(suspects, "asked", flags)


def _trim_block(block: pa.Table, responses: pa.Table, layout: _Layout) -> pa.Table:
    block, windows = _build_ordered_windows(block, layout)
    texts = block["text"].combine_chunks()
    word_bounds = windows.word_bounds
    starts, stops = windows.covered_by_all_but(
        windows.first_starts[~_concat_flags(responses)]
    )
    span_bounds = np.searchsorted(starts, word_bounds)
    doc_starts = np.repeat(word_bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pc.if_else(
                texts.is_valid(),
                _remove_word_spans(texts, starts, stops, span_bounds),
                None,
            ),
            "n_words": np.diff(word_bounds),
            "n_removed": np.diff(lengths_to_bounds(stops - starts)[span_bounds]),
            "spans": to_list_array(spans, span_bounds),
            "copies": block["copies"].cast(pa.int32()),
        }
    )


def _remove_word_spans(
    texts: pa.Array, starts: np.ndarray, stops: np.ndarray, span_bounds: np.ndarray
) -> pa.Array:
    data, bounds = flat_bytes(texts)
    offsets = np.append(word_offsets(data, bounds), len(data))
    byte_starts = offsets[starts]
    byte_stops = np.minimum(offsets[stops], np.repeat(bounds[1:], np.diff(span_bounds)))
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return to_binary_array(
        data[keep_mask],
        bounds - lengths_to_bounds(byte_stops - byte_starts)[span_bounds],
    ).cast(pa.string())


def _build_ordered_windows(
    block: pa.Table, layout: _Layout
) -> tuple[pa.Table, BlockWindows]:
    """Sort a block and build its windows. The order is deterministic so responses can be matched by position."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, BlockWindows(
        block["text"].combine_chunks(), layout.window, layout.shards
    )


def _block_shard_columns(block: pa.Table, windows: BlockWindows) -> dict[str, pa.Array]:
    return {
        "block": pa.repeat(block["block"][0], len(windows.shards)),
        "shard": pa.array(windows.shards, pa.int32()),
    }


def _answer(requests: pa.Table, list_column: str, flags: np.ndarray) -> pa.Table:
    bounds = lengths_to_bounds(pc.list_value_length(requests[list_column]).to_numpy())
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "flags": to_list_array(flags, bounds),
        }
    )


def _concat_flags(responses: pa.Table) -> np.ndarray:
    return _flatten_lists(responses.sort_by("shard")["flags"]).astype(bool)


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
