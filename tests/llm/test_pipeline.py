"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quadrille.frames import create_local_df
from quadrille.llm.reports import LANGUAGE_WEIGHTS, read_table
from quadrille.scratch import Staged
from quadrille.session import restoring_batch_bytes
from tests.support import get_sample_data_dir


@pytest.fixture(autouse=True)
def own_batch_size(spark):
    with restoring_batch_bytes(spark):
        yield


def collect_stage_results(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(Staged(stage(spark, results[-1], data_dir)).frame)
    return [result.collect() for result in results]


def count_packed_documents(sequences):
    return Counter(
        n
        for row in sequences
        for n, start in zip(row.doc_ids, row.starts, strict=True)
        if start == 0
    )


def write_labels(spark, data_dir, rows):
    create_local_df(spark, rows, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_produces_expected_output(spark, subwords_of):
    data_dir = get_sample_data_dir("sf0.01")
    raw, filtered, deduped, redacted, mixed, sequences = collect_stage_results(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    labels = read_table(spark, data_dir, "labels").collect()
    accepted_ids = {row.doc_id for row in filtered}
    assert set(deduped) < set(filtered) < set(raw)
    assert sum(
        (label.doc_id in accepted_ids) == label.quality for label in labels
    ) >= 0.98 * len(labels)
    assert len({row.text for row in deduped}) == len(deduped) > 0.8 * len(filtered)
    assert {row.doc_id for row in redacted} == {row.doc_id for row in deduped}
    assert 0 < len(set(redacted) - set(deduped)) < len(redacted) / 3
    assert set(mixed) < set(redacted)
    words = Counter(row.lang for row in mixed for _ in row.text.split())
    assert {
        lang: count / words.total() for lang, count in words.items()
    } == pytest.approx(LANGUAGE_WEIGHTS, abs=0.04)
    assert count_packed_documents(sequences) == Counter(row.doc_id for row in mixed)
    assert sum(row.n_tokens for row in sequences) == sum(
        len(subwords_of(row.text)) for row in mixed
    )


def test_all_stages_handle_edge_case_rows(spark, odd_docs, tmp_path):
    write_labels(spark, tmp_path, [(None, 1), (1, None)])
    *_, sequences = collect_stage_results(spark, odd_docs, str(tmp_path))
    assert count_packed_documents(sequences) == Counter(
        [1, 5, 6, 8, 9, 10, 11, -12, 2**62 + 1, None]
    )


def test_empty_input(spark, no_docs, tmp_path):
    write_labels(spark, tmp_path, [])
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def measure_max_batch_bytes(spark):
    """Return the size in bytes of the largest Arrow batch sent to Python from a single 20 MB partition."""

    @F.arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "rpad(string(id), 10000, ' word') AS text"
    )
    return (
        texts_df.select(get_batch_bytes("text").alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )


@pytest.mark.parametrize("name", ["quality", "near_duplicates", "mixing", "packing"])
def test_stage_limits_arrow_batch_size_for_long_texts(spark, no_docs, tmp_path, name):
    write_labels(spark, tmp_path, [])
    dict(corpus_pipeline.STAGES)[name](spark, no_docs, str(tmp_path))
    assert measure_max_batch_bytes(spark) < 4 << 20


def test_full_run_restores_arrow_batch_size(spark, no_docs, tmp_path):
    write_labels(spark, tmp_path, [])
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    initial_bytes = measure_max_batch_bytes(spark)
    corpus_pipeline.run(spark, str(tmp_path))
    assert measure_max_batch_bytes(spark) == initial_bytes > 4 << 20
