"""Tests for best-fit packing: worked examples, invariants, and lossless reconstruction of documents."""

from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from quadrille.llm import packing, reports
from quadrille.llm.best_fit import pack_best_fit
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, get_sample_data_dir

COSTS = {4: 6, 10: 11, 20: 25}


def test_worked_example():
    # 12 needs a size-20 bin, the others open cheaper size-10 bins, 3 and 4 fill gaps exactly, and the last bin shrinks.
    assert pack_best_fit([12, 9, 7, 7, 6, 4, 4, 3], COSTS) == (
        [0, 1, 0, 2, 3, 3, 4, 2],
        [0, 0, 12, 0, 0, 6, 0, 7],
        [20, 10, 10, 10, 4],
    )


def test_costs_determine_new_bin_capacity():
    assert pack_best_fit([5] * 4, {5: 1, 20: 9}).capacities == [5] * 4
    assert pack_best_fit([5] * 4, {5: 3, 20: 9}).capacities == [20]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_chunks_are_contiguous_and_bins_use_smallest_capacity(lengths):
    lengths = sorted(lengths, reverse=True)
    loads = Counter()
    bins, positions, capacities = pack_best_fit(lengths, COSTS)
    for length, bin_id, position in zip(lengths, bins, positions, strict=True):
        assert position == loads[bin_id]
        loads[bin_id] += length
    assert capacities == [
        min(size for size in COSTS if size >= loads[bin_id])
        for bin_id in range(len(loads))
    ]


def test_edge_case_documents_round_trip_through_packing(
    odd_docs, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 100)
    chunks = defaultdict(list)
    for row in packing.pack_sequences(
        odd_docs, vocabulary, {64: 80, 256: 280}
    ).collect():
        assert len(row.token_ids) == row.n_tokens == sum(row.lengths) <= row.capacity
        ends = accumulate(row.lengths)
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, ends, strict=True
        ):
            chunks[doc_id].append((start, row.token_ids[end - length : end]))
    for (doc_id, text), copies in Counter(EDGE_CASE_TEXTS).items():
        assert set(Counter(start for start, _ in chunks[doc_id]).values()) == {copies}
        *token_ids, last_id = (
            token for _, tokens in sorted(chunks[doc_id])[::copies] for token in tokens
        )
        assert last_id == vocabulary.end_id
        assert b"".join(vocabulary.pieces[token] for token in token_ids).decode() == (
            text or ""
        )


def test_plan_is_independent_of_partitioning(spark, vocabulary, monkeypatch, request):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 40)
    rows = [(n, generate_text(n % 7, 20 + n % 7 * 30)) for n in range(100)]
    plan = packing.plan_sequences(
        create_documents_df(spark, rows, 1), vocabulary
    ).collect()
    request.getfixturevalue("as_if_huge")
    assert_rows(
        packing.plan_sequences(create_documents_df(spark, rows[::-1], 4), vocabulary),
        plan,
    )


def test_sample_documents_are_fully_packed_with_high_utilisation(spark, subwords_of):
    rows = reports.packing_plan(spark, get_sample_data_dir("sf0.01")).collect()
    docs = reports.read_table(
        spark, get_sample_data_dir("sf0.01"), "documents"
    ).collect()
    lengths = {doc.doc_id: len(subwords_of(doc.text)) for doc in docs}
    chunks = [
        (n, start, min(8192, size - start))
        for n, size in lengths.items()
        for start in range(0, size, 8192)
    ]
    assert_rows([(row.doc_id, row.start, row.n_tokens) for row in rows], chunks)
    capacities = {row.sequence_id: row.capacity for row in rows}
    assert (
        sum(lengths.values()) > 0.99 * sum(capacities.values())
        and len(set(capacities.values())) > 2
    )


def test_empty_input(no_docs, vocabulary):
    assert packing.plan_sequences(no_docs, vocabulary).collect() == []
