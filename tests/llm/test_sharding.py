"""Tests for k-d tree sharding against a recursive pure-Python reference implementation."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quadrille.llm import reports
from quadrille.llm.sharding import ShardTree
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, get_sample_data_dir


def size(text):
    return len((text or "").encode()) + 8


def split(rows, first_shard, n_shards, ranges):
    if n_shards == 1:
        return [(row.doc_id, first_shard) for row in rows]
    axis = max(
        ranges,
        key=lambda name: (max(r[name] for r in rows) - min(r[name] for r in rows))
        / ranges[name],
    )
    rows = sorted(
        rows, key=lambda row: (row[axis], zlib.crc32(row.text.encode()), row.doc_id)
    )
    sizes = [size(row.text) for row in rows]
    n_left = n_shards // 2
    pivot = sum(
        sum(sizes[:n]) + sizes[n] / 2 < sum(sizes) * n_left / n_shards
        for n in range(len(rows))
    )
    return split(rows[:pivot], first_shard, n_left, ranges) + split(
        rows[pivot:], first_shard + n_left, n_shards - n_left, ranges
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigned_and_written_shards_match_reference(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = create_documents_df(
        spark, [(n, generate_text(n % 150, 5 + n % 40)) for n in range(400)]
    )
    docs = docs.withColumn("age", F.expr("if(doc_id % 3 = 0, 50, doc_id * 37 % 101)"))
    rows = docs.collect()
    tree = ShardTree.fit(
        docs,
        ["age", "n_chars"],
        target_bytes=sum(size(row.text) for row in rows) // 5 + 1,
    )
    ranges = {
        name: max(row[name] for row in rows) - min(row[name] for row in rows)
        for name in ("age", "n_chars")
    }
    assert tree.shards == 5
    assert_rows(tree.assignments().select("doc_id", "shard"), split(rows, 0, 5, ranges))

    tree.write(docs, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("doc_id", "shard"), split(rows, 0, 5, ranges))
    assert_rows(written_df.drop("shard"), rows)
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 5


def test_sample_shards_are_balanced_and_clustered_by_language(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs = reports.read_table(spark, data_dir, "documents")
    rows = reports.shard_assignments(spark, data_dir).join(docs, "doc_id").collect()
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += row.size
        assert (row.size, row.text_crc32, row.law) == (
            size(row.text),
            zlib.crc32(row.text.encode()),
            "bytes",
        )
    assert sorted(shard_bytes) == list(range(24))
    assert all(
        abs(n - shard_bytes.total() / 24) <= max(row.size for row in rows)
        for n in shard_bytes.values()
    )
    assert len({(row.shard, row.lang) for row in rows}) <= 24 * 2.5
    assert_contiguous_slots(rows)


def test_edge_case_rows(odd_docs):
    non_finite = F.expr(
        "CASE doc_id WHEN 1 THEN double('nan') WHEN 5 THEN double('inf') ELSE doc_id END"
    )
    tree = ShardTree.fit(
        odd_docs,
        ["lang", non_finite, "n_chars", F.expr("timestamp_seconds(n_chars)")],
        shards=3,
    )
    rows = tree.assignments().collect()
    routed_df = tree.route(odd_docs)
    assert_rows(
        [row[:3] for row in rows],
        [(n, size(t), zlib.crc32((t or "").encode())) for n, t in EDGE_CASE_TEXTS],
    )
    assert {row.shard for row in rows} <= {0, 1, 2}
    assert_contiguous_slots(rows)
    assert routed_df.columns == odd_docs.columns
    assert_rows(
        routed_df.select("doc_id", "shard", "cut"),
        [(row.doc_id, row.shard, "kept") for row in rows],
    )


def test_empty_input(no_docs):
    assert ShardTree.fit(no_docs, ["lang"], shards=2).assignments().collect() == []
