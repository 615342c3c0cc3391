"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.frames import create_local_df
from quadrille.llm import reports, simhash
from quadrille.llm.gray_index import GrayIndex, gray_rank
from quadrille.scratch import Staged
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, get_sample_data_dir


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def close_pairs(values, max_distance=3):
    return {
        (a, b)
        for a, b in combinations(sorted(set(values)), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def compute_expected_groups(rows):
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in hashed]
    components = find_connected_components(fingerprints, close_pairs(fingerprints))
    with_ids = [(doc_id, value) for doc_id, value in hashed if doc_id is not None]
    return [
        (
            doc_id,
            value,
            min((i for i, v in with_ids if v in components[value]), default=None),
        )
        for doc_id, value in hashed
    ]


def test_neighbours_in_gray_order_differ_in_one_bit():
    ordered = np.argsort(gray_rank(np.arange(256, dtype=np.uint64)))
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=4),
    st.lists(st.sets(st.integers(0, 63), max_size=4), min_size=1, max_size=30),
    st.integers(0, 6),
)
def test_index_finds_each_pair_within_hamming_distance_once(
    centres, bit_flips, max_distance
):
    values = [
        centre ^ sum(1 << bit for bit in bits)
        for centre in centres
        for bits in bit_flips
    ]
    batches = GrayIndex(np.array(values, np.uint64)).close_pairs(max_distance)
    pairs = [
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    ]
    assert sorted(pairs) == sorted(close_pairs(values, max_distance))


def test_shared_bits_are_stored_only_at_highest_level():
    root, children, _ = GrayIndex(
        np.array([0b0000, 0b0001, 0b1100, 0b1101], np.uint64)
    ).levels
    assert (~root.own).tolist() == [0b1101]
    assert children.own.tolist() == [0b1100, 0b1100]


def test_splitting_oversized_blocks_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_BLOCK", 150)
    rng = random.Random(0)
    values = {
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        for _ in range(500)
    }
    signed_rows = [(value - (value >> 63 << 64),) for value in values]
    fingerprints = Staged(
        create_local_df(spark, signed_rows, "fingerprint long").coalesce(2)
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in simhash.link_similar_fingerprints(fingerprints, 3).collect()
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, close_pairs(values)
    )
    assert (
        1
        < len(set(find_connected_components(values, edges).values()))
        < len(values) - 50
    )


def test_groups_match_reference_for_sample_documents(spark):
    rows = (
        reports.read_table(spark, get_sample_data_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in compute_expected_groups(rows)
    ]
    assert_rows(
        reports.near_duplicates(spark, get_sample_data_dir("sf0.001")), expected
    )


def test_groups_match_reference_for_edge_case_rows(odd_docs):
    rows = simhash.find_near_duplicate_groups(odd_docs).collect()
    assert_rows(
        [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in rows],
        compute_expected_groups(EDGE_CASE_TEXTS),
    )


def test_deduplication_keeps_one_unmodified_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = {
        row.doc_id: row for row in odd_docs.collect() if row.doc_id not in (3, 4, 7)
    }
    assert_rows(deduped_df, expected.values())


@pytest.mark.usefixtures("as_if_huge")
def test_deduplicates_large_group_without_broadcast_joins(spark):
    original = generate_text(0, 1500)
    rows = [(n, original + f" edit{n % 4}") for n in range(20)] + [
        (n, generate_text(n)) for n in range(20, 30)
    ]
    group_ids = {group_id for _, _, group_id in compute_expected_groups(rows)}
    assert len(group_ids) == 11
    assert_rows(
        simhash.drop_near_duplicates(create_documents_df(spark, rows)).select("doc_id"),
        [(n,) for n in group_ids],
    )


def test_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
