"""Tests for behavior on a large cluster: skew handling, efficient query plans, and safe task retries."""

import re
from collections import Counter
from itertools import groupby, pairwise
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.builders import make_edges, polygon, square
from tests.support.compare import assert_rows, get_executed_plan
from zonepress import session
from zonepress.operators.flatten import flat_features, with_salted_type_key
from zonepress.operators.joins import lookup, size_aware_join, splittable_join
from zonepress.operators.numbering import find_consecutive_runs, with_row_number
from zonepress.operators.reachability import find_reachable_from
from zonepress.plans import cascades, deliveries, documents, publication, spatial
from zonepress.sources.tables import open_tables, override_tables

# Simulate terabyte-scale behavior on a few thousand rows by disabling auto-broadcast and using tiny partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition. Collects all columns to prevent column pruning."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def add_skew(df, **values):
    """Set the given column values on a third of the rows, and spread the rows over several input partitions."""
    skewed_columns = {
        name: F.when(F.expr("t_id % 3 = 0"), value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return session.checkpoint(df.withColumns(skewed_columns).repartition(8))


def test_skewed_key_is_split_when_joined_to_aggregate_on_same_key(spark, configure):
    configure(LARGE_SCALE_CONF)
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "id AS t_id", "IF(id % 3 = 0, 0, id) AS key"
    )
    counts_df = df.groupBy("key").agg(F.expr("count(*) AS size"))
    assert max_partition_fraction(df.join(counts_df, "key")) > 1 / 3
    assert max_partition_fraction(splittable_join(df, counts_df, ["key"])) < 0.1


def test_null_join_keys_are_spread_across_partitions_without_aqe(spark, configure):
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(60_000).selectExpr("id AS t_id", "IF(id % 5 = 0, id, NULL) AS key")
    assert (
        max_partition_fraction(lookup(df, spark.range(60_000).toDF("key"), "key")) < 0.1
    )


def test_high_fanout_keys_are_spread_across_partitions(spark, source, configure):
    configure(
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "true"}
    )
    source_dir = source(
        document_edge=make_edges(
            *((n, 0) for n in range(1, 2001)), *((0, -n) for n in range(1, 2001))
        ),
        plan_feature=[dict(geometrie=polygon(square(0, 0, 10)))] * 2000,
    )
    for job, n_rows in (
        (documents.document_relay_edges, 4_000_000),
        (spatial.check_zoning_overlaps, 1_999_000),
    ):
        partition_sizes = [
            row["count"]
            for row in job(spark, source_dir)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == n_rows
        assert max(partition_sizes) < 0.1 * n_rows


def test_only_duplicate_features_are_aggregated(spark, source):
    features = [
        dict(t_ili_tid=str(n), geometrie=polygon(square(n, 0, 1)))
        for n in [*range(500), 7]
    ]
    flat_df = flat_features(open_tables(spark, source(plan_feature=features)))
    unique_plan, merged_plan = (
        flat_df._jdf.queryExecution()
        .optimizedPlan()
        .children()
        .mkString("\0")
        .split("\0")
    )
    wide_aggregate_pattern = re.compile(r"Aggregate \[t_ili_tid#")
    assert not wide_aggregate_pattern.search(unique_plan)
    assert wide_aggregate_pattern.search(merged_plan) and re.search(
        r"Join Inner, .*filter_bits#", merged_plan
    )
    assert flat_df.count() == 500


def find_shuffles(plan) -> list:
    """Return the shuffle exchanges in a physical plan, including those inside adaptive query stages."""
    class_name = plan.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec" or class_name.endswith("QueryStageExec"):
        return find_shuffles(
            plan.executedPlan()
            if class_name == "AdaptiveSparkPlanExec"
            else plan.plan()
        )
    child_shuffles = (
        find_shuffles(plan.children().apply(n)) for n in range(plan.children().size())
    )
    return sum(child_shuffles, [plan] if class_name == "ShuffleExchangeExec" else [])


def test_unique_features_are_shuffled_at_most_once_and_never_when_bucketed(
    spark, sample, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def count_geometry_shuffles(df):
        unique_plan = (
            df._jdf.queryExecution().executedPlan().executedPlan().children().head()
        )
        return sum(
            "geometrie#" in shuffle.output().toString()
            for shuffle in find_shuffles(unique_plan)
        )

    unbucketed_df, bucketed_df = map(
        flat_features,
        (open_tables(spark, sample), publication.bucket_features(spark, sample)),
    )
    assert (
        count_geometry_shuffles(unbucketed_df),
        count_geometry_shuffles(bucketed_df),
    ) == (1, 0)
    assert_rows(bucketed_df, unbucketed_df.collect())


def test_skewed_type_key_is_salted_before_bucketing(spark, source):
    features_df = open_tables(
        spark, source(plan_feature=[dict(typ=n % 3 and n) for n in range(3000)])
    )["plan_feature"]
    counts_df = (
        with_salted_type_key(features_df, per_key=50).groupBy("type_key").count()
    )
    assert counts_df.selectExpr(
        "max(count) < 100", "count(*)", "sum(count)"
    ).first() == (True, 2020, 3000)


def test_bfs_anti_joins_frontier_only_against_visited_junction_nodes(
    spark, source, monkeypatch
):
    anti_join_sizes = []
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join

    def join_spy(df, other, on=None, how=None):
        if how == "left_anti":
            anti_join_sizes.append(other.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    cyclic_tables = open_tables(
        spark,
        source(document_edge=make_edges(*pairwise(range(6)), (1, 2), (5, 3), (5, 0))),
    )
    reachable_df = find_reachable_from(
        cyclic_tables["document_edge"], spark.range(1).toDF("dokument")
    )
    assert sorted(reachable_df.collect()) == [(0, n, n) for n in range(1, 6)]
    assert anti_join_sizes == [0, 0, 0, 1, 1, 1]


def test_chains_through_hub_node_are_spread_across_partitions(spark, source, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    source_dir = source(
        document_edge=make_edges(
            *((n, 0) for n in range(1, 1001)), *((0, -n) for n in range(1, 1001))
        )
    )
    partition_sizes_df = (
        cascades.cascade_edge_chains(spark, source_dir)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.selectExpr(
        "sum(count)", "max(count) < 0.1 * sum(count)"
    ).first() == (1_002_000, True)


def test_join_side_is_broadcast_only_when_measured_size_is_small(spark):
    left_df = spark.range(10).selectExpr("id", "1 AS a")
    right_df = spark.range(10).selectExpr("id", "2 AS b")
    plans = [
        get_executed_plan(size_aware_join(left_df, a, right_df, b, ["id"]))
        for a, b in ((1e12, 9), (9, 1e12), (1e12, 1e12))
    ]
    strategies = ["BuildRight", "BuildLeft", "SortMergeJoin"]
    assert [re.search("|".join(strategies), plan)[0] for plan in plans] == strategies


def test_file_is_parsed_and_validated_once_without_a_join(spark, sample):
    plan = get_executed_plan(
        deliveries.read_accepted_files(spark, sample, "size(baskets) AS n_baskets")
    )
    assert (
        plan.count("from_xml(StructField(HEADER"),
        plan.count("array_except("),
        plan.count("Join"),
    ) == (1, 1, 0)


def test_keys_are_deterministic_across_task_retries(spark, sample):
    if "," not in spark.sparkContext.master:
        pytest.skip("this session does not retry tasks")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    tables = open_tables(spark, sample)
    flaky_df = (
        tables["transfer_file"]
        .repartition(8)
        .mapInArrow(fail_first_attempt, tables["transfer_file"].schema)
    )
    result_df = deliveries.import_resolve_references(
        spark, override_tables(tables, transfer_file=flaky_df)
    )
    assert_rows(
        result_df, deliveries.import_resolve_references(spark, tables).collect()
    )


def test_checkpoints_use_shared_folder_and_cluster_requires_checkpoint_dir(spark):
    checkpoint_path = (
        session.checkpoint(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert session.get_shared_folder(spark).removeprefix("file:") in checkpoint_path
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_row_numbering_of_single_group_is_spread_across_partitions(spark, configure):
    configure(LARGE_SCALE_CONF)
    numbered_df = with_row_number(
        spark.range(9_000).selectExpr("'one' AS town", "-id AS at"),
        ["town", "at"],
        "number",
    )
    assert numbered_df.filter("number != at + 8999").isEmpty()
    assert max_partition_fraction(numbered_df) < 0.1


@pytest.mark.parametrize("block_size", [1, 4, 4096])
def test_consecutive_runs_are_merged_across_blocks(spark, block_size):
    df = spark.range(600).selectExpr("id % 3 AS key", "id div 3 AS number")
    df = df.filter("key = 0 OR hash(key, number) % 4 != 0")
    expected = []
    for (key, _), run in groupby(
        enumerate(sorted(df.collect())),
        lambda item: (item[1].key, item[1].number - item[0]),
    ):
        numbers = [row.number for _, row in run]
        expected.append((key, numbers[0], numbers[-1]))
    assert_rows(find_consecutive_runs(df, ["key"], "number", block_size), expected)


def test_connected_components_are_computed_without_broadcast(spark, source, kept_plans):
    tables = open_tables(spark, source(document_edge=make_edges(*pairwise(range(12)))))
    components_df = documents.document_groups(
        spark,
        override_tables(tables, document_edge=tables["document_edge"].repartition(4)),
    )
    assert any("Join" in plan for plan in kept_plans)
    assert not any(
        "BroadcastExchange" in plan
        for plan in [*kept_plans, get_executed_plan(components_df)]
    )
    assert_rows(components_df, [(n, 0, 12, 0) for n in range(12)])
