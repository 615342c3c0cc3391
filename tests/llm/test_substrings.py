"""Tests for substring deduplication against reference SQL and a brute-force set of all sliding windows."""

import random
import re

import duckdb
import numpy as np
import pytest

from quadrille.llm import reports, window_groups
from quadrille.llm.reports_sql import REPEATED_PASSAGES_SQL
from quadrille.llm.substrings import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_rows, get_physical_plan, get_sample_data_dir


def remove_duplicate_substrings(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words = re.findall(r"([^ \t-\r]+)([ \t-\r]*)", text or "")
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                passage := tuple(word for word, _ in words[start : start + window])
            ) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduped = "".join(
            word + space
            for index, (word, space) in enumerate(words)
            if index not in removed
        )
        results[doc_id, text] = (
            doc_id,
            text and re.match(r"[ \t-\r]*", text)[0] + deduped,
            len(words),
            sorted(removed),
        )
    return [results[row] for row in rows]


def assert_substrings_deduplicated(result_df, input_rows, window):
    result_rows = result_df.collect()
    assert all(
        row.n_removed == sum(stop - start for start, stop in row.spans)
        for row in result_rows
    )
    actual = [
        (*row[:3], [index for span in row.spans for index in range(*span)])
        for row in result_rows
    ]
    assert_rows(actual, remove_duplicate_substrings(input_rows, window))


def test_sketch_never_underestimates_and_has_few_false_positives():
    cells = np.random.default_rng(0).integers(0, 2**32, 50_000, np.uint32)
    cells[:1000], counts = cells[1000:2000], np.ones(len(cells), np.int8)
    counts[2000:3000] = 2
    estimates = window_groups.count_min_estimates(cells, counts)
    assert (estimates[:3000] == 2).all() and (estimates[3000:] == 2).mean() < 0.02


def test_digests_colliding_in_one_half_are_grouped_separately():
    first_indices, counts = window_groups.group_digests(
        np.array([5, 5, 5, 1]), np.array([2, 3, 2, 2])
    )
    assert sorted(zip(first_indices, counts, strict=True)) == [(0, 2), (1, 1), (3, 1)]


@pytest.mark.parametrize(("window", "cells"), [(1, 4), (7, 4), (7, 0)])
def test_deduplicates_across_blocks_and_shards_regardless_of_sketch_size(
    spark, monkeypatch, window, cells
):
    monkeypatch.setattr(window_groups, "CELLS_PER_WINDOW", cells)
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices(["a ", "A\n", "é  ", "a\t"], k=rng.randrange(40))))
        for n in range(150)
    ]
    rng.shuffle(rows)
    assert_substrings_deduplicated(
        remove_repeated_passages(
            create_documents_df(spark, rows), window, block_bytes=400, shard_bytes=3000
        ),
        rows,
        window,
    )


def test_edge_case_rows(odd_docs):
    assert_substrings_deduplicated(
        remove_repeated_passages(odd_docs, 20, block_bytes=10_000), EDGE_CASE_TEXTS, 20
    )


def test_sample_documents_match_sql_and_are_scanned_once(spark):
    result_df = reports.repeated_passages(spark, get_sample_data_dir("sf0.01"))
    with duckdb.connect() as conn:
        conn.read_parquet(
            f"{get_sample_data_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        assert_rows(result_df, conn.sql(REPEATED_PASSAGES_SQL).fetchall())
    assert get_physical_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
