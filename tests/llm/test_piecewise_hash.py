"""Tests for piecewise hashes against a byte-by-byte reference implementation, and for similarity after edits."""

import pytest
import xxhash
from pyspark.sql import functions as F

from quadrille.frames import create_local_df
from quadrille.llm.piecewise_hash import (
    ALPHABET,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.llm.corpus import generate_text


def compute_reference_signature(data, block_size):
    chunks, start = [], 0
    for end in range(1, len(data) + 1):
        value = (
            ~int.from_bytes(data[max(end - 7, 0) : end].rjust(7, b"\0"), "little")
            * 0x9E3779B97F4A7C15
            % 2**64
        )
        if (
            value ^ value >> 32
        ) * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // block_size or end == len(data):
            if chunks[-1:] != [data[start:end]]:
                chunks.append(data[start:end])
            start = end
    return "".join(ALPHABET[xxhash.xxh3_64_intdigest(chunk) % 64] for chunk in chunks)


def score_pairs(spark, pairs, fingerprint_fn=piecewise_hash):
    left = fingerprint_fn(F.col("a"))
    right = fingerprint_fn(F.col("b"))
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    rows = pairs_df.select(
        fingerprint_similarity(left, right), fingerprint_similarity(right, left)
    ).collect()
    assert all(score == swapped_score for score, swapped_score in rows)
    return [row[0] for row in rows]


def test_signatures_match_reference_for_edge_case_texts(odd_docs):
    for text, fingerprint in odd_docs.select(
        "text", piecewise_hash(F.col("text"))
    ).collect():
        data, (block_size, fine, coarse) = (text or "").encode(), fingerprint.split(":")
        assert (fine, coarse) == (
            compute_reference_signature(data, int(block_size)),
            compute_reference_signature(data, 2 * int(block_size)),
        )
        assert len(fine) <= 64 and (
            block_size == "1"
            or len(compute_reference_signature(data, int(block_size) // 2)) > 64
        )


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(0, 2000)
    other = generate_text(1, 2000)
    edits = [
        text,
        "A new first line.\n" + text,
        text[:9000] + other[:3000],
        text[:4000] + other[:8000],
        other,
    ]
    identical, shifted, small_edit, large_edit, unrelated = score_pairs(
        spark, [(text, edit) for edit in edits]
    )
    assert (
        1 == identical > shifted > 0.9 > small_edit > 0.5 > large_edit > 0.2 > unrelated
    )


def test_signatures_are_compared_only_at_compatible_block_sizes(spark):
    pairs = [
        ("8:ABCD:XY", "8:ABED:ZZ"),
        ("8:ABCD:XY", "16:XYZW:Q"),
        ("8:AB:AB", "32:AB:AB"),
        ("1::", "1::"),
    ]
    assert score_pairs(
        spark, [*pairs, ("1::", "1:A:A"), (None, "1::")], lambda col: col
    ) == [0.75, 0.5, 0, 1, 0, None]


def test_empty_input_and_invalid_signature_length(no_docs):
    assert no_docs.select(piecewise_hash(F.col("text"))).collect() == []
    with pytest.raises(ValueError, match="at least one piece"):
        piecewise_hash(F.col("text"), 0)
