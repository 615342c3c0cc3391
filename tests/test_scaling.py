"""Scalability tests: scan pruning, shuffle avoidance, bounded task sizes and fault tolerance."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quadrille.functions.geometry import CENTRES_AS_COLUMNS
from quadrille.jobs import rank_state
from quadrille.operators import connectivity, kmeans, least_squares, pagerank
from quadrille.operators.graph import LinkGraph
from quadrille.operators.joins import join_lookup, join_candidates
from quadrille.operators.running_totals import SortedRuns
from quadrille.operators.selection import top_k_per_group
from quadrille.plans import forecasting, hotspots, incidents, link_graph
from quadrille.scratch import Staged
from quadrille.store import VersionedStore
from tests import brute_force
from tests.support import assert_rows, get_physical_plan, write_tables

LINKS = [(f"p{i % 23}", f"p{i * i % 31}") for i in range(200)] + [
    ("x", "y"),
    ("y", "x"),
]

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_SIZE_LIMIT = 8000


def test_category_filter_and_projection_are_pushed_down(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    plan = get_physical_plan(hotspots.largest_hotspot(spark, awkward_dir))
    assert "EqualTo(category,CAR BREAK-IN)" in plan
    assert "struct<incident_id:bigint,category:string,x:string,y:string>" in plan


@pytest.mark.parametrize(
    "report",
    [
        forecasting.matching_counts,
        forecasting.rarest_matches,
        incidents.evidence_counts,
    ],
)
def test_district_and_weekday_filters_are_pushed_down(
    spark, awkward_dir, configure, report
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    assert re.search(
        r"PushedFilters: .*Or\(\w+\(pd_district.*\(day_of_week",
        get_physical_plan(report(spark, awkward_dir)),
    )


def test_link_extraction_parses_once_without_shuffle(spark, awkward_dir):
    plan = get_physical_plan(link_graph.numbered_links(spark, awkward_dir))
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("regexp_extract_all"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_nearest_centre_assignment_avoids_joins_shuffles_and_python_udfs(
    spark, awkward_dir
):
    assert not re.search(
        "Join|Exchange|Python",
        get_physical_plan(hotspots.nearest_posts(spark, awkward_dir)),
    )


@pytest.mark.parametrize("k", [24, CENTRES_AS_COLUMNS, 64])
def test_cluster_assignment_codegen_stays_below_jit_limit(
    spark, awkward_dir, configure, capsys, k
):
    configure({"spark.sql.adaptive.enabled": "false"})
    positions = kmeans.aggregate_positions(
        hotspots.located_incidents(spark, awkward_dir)
    )
    kmeans.assign(positions, [(i / 7, i / 3) for i in range(k)]).groupBy(
        "cluster"
    ).sum().explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_group(
            spark.range(99).selectExpr("id", "id % 2 AS part"), ["part"], ["id"], 3
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("slice_links", [3, 1000], ids=["hubs", "no hubs"])
def test_pagerank_iteration_does_not_shuffle_or_sort_links(
    spark, monkeypatch, slice_links
):
    monkeypatch.setattr("quadrille.operators.graph.SLICE_LINKS", slice_links)
    with LinkGraph.from_links(
        spark.createDataFrame(LINKS, "src string, dst string")
    ) as graph:
        ranks = pagerank.run_iterations(graph, 2)
        ranks.collect()
        link_side = re.search(
            r"SortMergeJoin(.*?)InMemoryTableScan", get_physical_plan(ranks), re.DOTALL
        ).group(1)
    assert not re.search("Exchange|Sort", link_side)


@pytest.mark.parametrize("slice_links", [3, 1000], ids=["hubs", "no hubs"])
def test_saved_links_are_not_reshuffled(
    spark, tmp_path, monkeypatch, configure, slice_links
):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    original_write = VersionedStore.write
    plans = []

    def capture_plan_and_write(store, df):
        plans.append(get_physical_plan(df))
        return original_write(store, df)

    monkeypatch.setattr("quadrille.operators.graph.SLICE_LINKS", slice_links)
    rank_state.start_run(
        spark.createDataFrame(LINKS, "src string, dst string"), old_path
    )
    monkeypatch.setattr(VersionedStore, "write", capture_plan_and_write)
    configure({"spark.sql.shuffle.partitions": "5"})
    rank_state.step_run(spark, old_path, new_path)
    rank_state.resume_run(spark, new_path, 2)
    state, _ = rank_state.resume_run(spark, new_path, 3)
    assert_rows(
        state.ranks.select("page", "page_rank"),
        brute_force.compute_page_ranks(LINKS, 3).items(),
    )
    link_sides = re.findall(r"SortMergeJoin(.*?)FileScan", "".join(plans), re.DOTALL)
    assert ["targets" in side and "Exchange" not in side for side in link_sides] == [
        True
    ] * 3


def test_adjacency_is_not_reshuffled_for_small_graph(spark, monkeypatch, configure):
    monkeypatch.setattr("quadrille.operators.graph.SLICE_LINKS", 3)
    configure({"spark.sql.shuffle.partitions": "200"})
    with LinkGraph.from_links(
        spark.createDataFrame(LINKS, "src string, dst string")
    ) as graph:
        assert (
            "Exchange"
            not in get_physical_plan(graph.adjacency).split("collect_list")[0]
        )


@pytest.mark.parametrize("slice_links", [3, 1000], ids=["hubs", "no hubs"])
def test_partition_size_stays_bounded_as_link_count_grows(
    spark, tmp_path, monkeypatch, configure, slice_links
):
    monkeypatch.setattr("quadrille.operators.graph.SLICE_LINKS", slice_links)
    monkeypatch.setattr("quadrille.operators.graph.LINKS_PER_TASK", 200)
    configure({"spark.sql.shuffle.partitions": "2"})
    pairs = [(f"p{i % 1000}", f"p{i}") for i in range(4000)]
    adjacency_df = link_graph.adjacency_lists(
        spark, write_tables(tmp_path, link_pairs=pairs)
    )
    rows = adjacency_df.select(F.spark_partition_id(), "*").collect()
    assert max(Counter(row[0] for row in rows).values()) <= 400
    assert_rows([row[1:] for row in rows], [(src, 4, dst, 1) for src, dst in pairs])


@pytest.mark.parametrize(("partitions", "is_hot"), [(4, False), (400, True)])
def test_hot_key_threshold_depends_on_partition_count(
    spark, as_if_huge, configure, partitions, is_hot
):
    lookup = Staged(spark.range(10).toDF("key"))
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    df = spark.range(0, 10_000, 1, 2).selectExpr("if(id % 100 = 0, 0, id) AS key")
    assert (
        "Broadcast" in get_physical_plan(join_lookup(df, lookup, ["key"]))
    ) == is_hot


def test_table_with_few_oversized_rows_is_not_broadcast(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("quadrille.scratch.BROADCAST_BYTES", 1000)
    df = spark.range(0, 900, 1, 9).selectExpr("id", "0L AS key")
    wide_table = Staged(
        spark.range(2).selectExpr("id AS key", "repeat('x', 2000) AS load")
    )
    for joined_df, expected_count in [
        (join_lookup(df, wide_table, ["key"]), 900),
        (join_candidates(df.drop("key"), wide_table), 1800),
    ]:
        assert "Broadcast" not in get_physical_plan(joined_df)
        rows = joined_df.select(F.spark_partition_id(), "id", "key").collect()
        assert len({row[1:] for row in rows}) == len(rows) == expected_count
        assert max(Counter(row[0] for row in rows).values()) < 0.7 * expected_count


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_avoids_partition_skew_on_hot_keys(spark, as_if_huge, how):
    df = spark.range(0, 9000, 1, 9).selectExpr(
        "id", "if(id % 5 < 4, id % 2, nullif(id % 49, 9)) AS key"
    )
    lookup = Staged(spark.range(0, 50, 2).selectExpr("id AS key", "-id AS value"))
    joined_rows = (
        join_lookup(df, lookup, ["key"], how)
        .select(F.spark_partition_id(), "*")
        .collect()
    )
    assert_rows(
        [row[1:] for row in joined_rows], df.join(lookup.frame, "key", how).collect()
    )
    assert max(Counter(row[0] for row in joined_rows).values()) <= 1000


def test_pagerank_recovers_from_loss_of_all_executor_data(spark, monkeypatch):
    jsc = spark.sparkContext._jsc
    original_init = Staged.__init__

    def stage_and_drop_executor_data(self, *args, **metrics):
        original_init(self, *args, **metrics)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    monkeypatch.setattr(Staged, "__init__", stage_and_drop_executor_data)
    ranks = pagerank.rank_pages(
        spark.createDataFrame(LINKS, "src string, dst string"), 9
    )
    assert_rows(
        ranks.select("page", "page_rank"),
        brute_force.compute_page_ranks(LINKS, 9).items(),
    )


def test_task_retries_do_not_double_count(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    links = spark.createDataFrame(LINKS, "src string, dst string").coalesce(2)
    assert Staged(links.mapInArrow(fail_first_attempt, links.schema)).rows == len(LINKS)
    assert_rows(
        connectivity.find_connected_components(
            links.mapInArrow(fail_first_attempt, links.schema)
        ),
        brute_force.find_components(LINKS),
    )
    training_df = spark.range(0, 50, 1, 2).selectExpr(
        "2D * id + 1 AS y", "array(double(id)) AS features"
    )
    fit = least_squares.fit(
        training_df.mapInArrow(fail_first_attempt, training_df.schema)
    ).first()
    assert (fit.n_rows, fit.coefficients) == (50, pytest.approx([1, 2]))


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_accumulate_across_sorted_runs(spark):
    runs = SortedRuns(
        spark.range(90).withColumn("group", F.expr("id DIV 80")),
        ["group"],
        ["id"],
        F.col("id"),
    )
    assert runs.rows.filter("group = 0").select("run").distinct().count() > 1
    expected = [
        (n, sum(range(n // 80 * 80, n)), sum(range(80) if n < 80 else range(80, 90)))
        for n in range(90)
    ]
    assert_rows(runs.with_totals().select("id", "before", "total"), expected)
