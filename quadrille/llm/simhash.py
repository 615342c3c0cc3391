"""Near-duplicate detection using SimHash (Charikar, 2002) and a Gray-order hierarchical index."""

import math
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.link_combiners import STAR_SCHEMA, to_stars
from quadrille.llm.gray_index import GrayIndex
from quadrille.operators.connectivity import LINKS_IN_MEMORY, compute_component_labels
from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged

HASH_SEED = 42
USUAL_BLOCK = 512
LARGEST_BLOCK = 1 << 15

_SHINGLES_AT_ONCE = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit fingerprint as a long. A bit is set if it is set in over half of the shingle hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes = (
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(hashes, np.uint64).view(np.int64))

    return fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest ``doc_id``
    in the connected component. Duplicate rows are preserved. Rows with a null id still connect other rows; a
    component with only null ids has a null ``component_id``. Other columns are ignored.
    """
    fingerprints_df = Staged(
        docs.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    ).frame
    return _with_group_min_key(fingerprints_df, "doc_id", max_distance).selectExpr(
        "doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by hash.
    Texts without words form one group.
    """
    row_key = F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)"
    ).alias("identity")
    fingerprints_df = Staged(
        docs.select(row_key, simhash(F.col("text"), shingle_words).alias("fingerprint"))
    ).frame
    key_counts_df = (
        _with_group_min_key(fingerprints_df, "identity", max_distance)
        .groupBy("identity", "first")
        .count()
    )
    duplicates_df = key_counts_df.filter("identity != first OR count > 1").selectExpr(
        "identity", "identity = first AS stays"
    )
    duplicate_keys = Staged(duplicates_df, repeats=F.count_if("stays"))

    keyed_df = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated_df = join_lookup(
        keyed_df, duplicate_keys.select("identity"), ["identity"], "anti"
    )
    if duplicate_keys.metrics["repeats"]:
        tied_df = join_lookup(
            keyed_df,
            duplicate_keys.derive(duplicate_keys.frame.filter("stays")),
            ["identity"],
            "semi",
        )
        deduplicated_df = deduplicated_df.unionByName(
            tied_df.groupBy("identity").agg(
                F.expr("min_by(row, xxhash64(to_json(row))) AS row")
            )
        )
    return deduplicated_df.select("row.*")


def link_similar_fingerprints(distinct: Staged, max_distance: int) -> DataFrame:
    """Return ``src, dst`` edges between distinct fingerprints, with the same connectivity as all close pairs.

    Each block is indexed and searched by one task, which reduces the matching pairs to a spanning forest.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(
            f"the bit distance must lie between 0 and 63, not {max_distance}"
        )

    def search_block(block: pa.Table) -> pa.Table:
        pairs = GrayIndex(block["fingerprint"].to_numpy().view(np.uint64)).close_pairs(
            max_distance
        )
        edges = (
            pa.record_batch({"src": src.view(np.int64), "dst": dst.view(np.int64)})
            for src, dst in pairs
        )
        stars = to_stars(to_stars(edges, 0, LINKS_IN_MEMORY), 0, LINKS_IN_MEMORY)
        return pa.Table.from_batches(
            stars, pa.schema(dict.fromkeys(["src", "dst", "lot"], pa.int64()))
        )

    blocks = _blocks(distinct, max_distance).groupBy("mask", "pattern")
    return blocks.applyInArrow(search_block, STAR_SCHEMA).select("src", "dst")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def _with_group_min_key(
    fingerprints_df: DataFrame, key: str, max_distance: int
) -> DataFrame:
    """Add ``first``, the smallest ``key`` in the row's near-duplicate group. Each fingerprint is searched only once."""
    distinct = Staged(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(key).alias("first"), F.count("*").alias("copies")
        )
    )
    component_labels = compute_component_labels(
        link_similar_fingerprints(distinct, max_distance)
    ).select("id AS fingerprint", "leader")
    duplicates_df = distinct.frame.join(
        component_labels.join_side(), "fingerprint", "left"
    ).filter("copies > 1 OR leader IS NOT NULL")
    members = Staged(
        duplicates_df.selectExpr(
            "fingerprint", "first", "nvl(leader, fingerprint) AS leader"
        )
    )
    group_min_keys = members.derive(
        members.frame.groupBy("leader").agg(F.min("first").alias("first"))
    )
    min_key_lookup = Staged(
        join_lookup(members.frame.drop("first"), group_min_keys, ["leader"]).drop(
            "leader"
        )
    )
    return join_lookup(
        fingerprints_df, min_key_lookup, ["fingerprint"], "left"
    ).withColumn("first", F.coalesce("first", key))


def _blocks(distinct: Staged, max_distance: int) -> DataFrame:
    """Build the top levels of the index: blocks of fingerprints that share a ``pattern`` under a ``mask``.

    A block's unmasked bits are divided round-robin into ``max_distance + 1`` bands. Close fingerprints match on at
    least one band, so they share a child block. Blocks too large for a task are split again without losing pairs.
    """
    pending_df, masks, finished_dfs = (
        distinct.frame.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    band_bits = max(1, math.ceil(math.log2(1 + distinct.rows / USUAL_BLOCK)))
    while True:
        child_masks = [
            np.array(_child_masks(mask, max_distance + 1, band_bits), np.int64)
            for mask in masks
        ]
        children_by_mask = F.map_from_arrays(
            F.lit(np.array(masks, np.int64)), F.array(*map(F.lit, child_masks))
        )
        exploded_df = pending_df.select(
            "fingerprint", F.explode(children_by_mask[F.col("mask")]).alias("mask")
        )
        blocks_df = exploded_df.withColumn("pattern", F.expr("fingerprint & mask"))
        sizes_df = blocks_df.groupBy("mask", "pattern").count()
        oversized = Staged(
            sizes_df.filter(
                f"count > {LARGEST_BLOCK} AND bit_count(~mask) > {max_distance}"
            ).drop("count")
        )
        if not oversized.rows:
            return reduce(DataFrame.unionByName, finished_dfs, blocks_df)
        finished_dfs.append(
            join_lookup(blocks_df, oversized, ["mask", "pattern"], "anti")
        )
        pending_df = Staged(
            join_lookup(blocks_df, oversized, ["mask", "pattern"], "semi")
            .drop("pattern")
            .distinct()
        ).frame
        masks, band_bits = [
            row.mask for row in oversized.frame.select("mask").distinct().collect()
        ], 64


def _child_masks(mask: int, n_bands: int, band_bits: int) -> list[int]:
    """Return one mask per band: ``mask`` plus that band's bits. Masks are signed to match Spark's longs."""
    unmasked_bits = [
        bit
        for bit in (-1 << 63, *(1 << shift for shift in range(62, -1, -1)))
        if not mask & bit
    ]
    return [
        mask | sum(unmasked_bits[band::n_bands][:band_bits]) for band in range(n_bands)
    ]
