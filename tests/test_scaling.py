import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakesounder.operators.snapshots import Snapshots
from lakesounder.scaling import graphs, ordering
from lakesounder.scaling.frames import run_concurrently
from lakesounder.scaling.joins import BROADCAST_SETTING, Lookup, join_lookup
from lakesounder.scaling.scratch import scratch_folder, shared_folder
from lakesounder.scaling.skew import (
    ROWS_PER_KEY_SETTING,
    repartition_by_row_count,
    row_count,
)
from tests.comparing import collect_sorted_rows
from tests.lakes import add, commit, make_df, write_lake


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where half the rows have key 0 and the rest are spread across many keys."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % (num_rows // 3))
    return spark.range(num_rows).select(
        "id", key.alias("key"), F.pmod(F.hash("id"), F.lit(5)).alias("amount")
    )


def largest_task_share(df):
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.fixture
def wide_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(ROWS_PER_KEY_SETTING, "200")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(any_spark, how):
    df = create_skewed_df(any_spark, 90).withColumn(
        "key", F.when(F.col("id") % 7 != 0, F.col("key"))
    )
    lookup_df = make_df(
        any_spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key bigint, fact string",
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], "id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_is_broadcast_only_within_threshold(wide_spark):
    wide_spark.conf.set(BROADCAST_SETTING, "2000")
    small_df, large_df = (
        wide_spark.range(10).withColumn("text", F.lit("x" * length))
        for length in (10, 1000)
    )
    assert Lookup(small_df, ["id"]).fits_broadcast
    assert not Lookup(large_df, ["id"]).fits_broadcast


def test_skewed_join_key_is_distributed_across_tasks(wide_spark):
    df = create_skewed_df(wide_spark, 30_000)
    lookup_df = wide_spark.range(10_000).toDF("key")
    assert largest_task_share(df.join(lookup_df, "key")) > 0.5
    assert largest_task_share(join_lookup(df, lookup_df, ["key"], "id")) < 0.15


@pytest.mark.parametrize("count", [1000, 4000])
def test_partition_size_stays_bounded_as_row_count_grows(small_task_spark, count):
    df = small_task_spark.range(count)
    assert (row_count(df), row_count(df.limit(0))) == (count, 0)
    assert largest_task_share(repartition_by_row_count(df, ["id"], count)) * count < 150


def test_live_files_of_large_log_are_computed_in_bounded_tasks(
    small_task_spark, tmp_path
):
    lines = commit("t", 0, *(add(f"f{i}", 1) for i in range(1000)))
    lake = write_lake(small_task_spark, tmp_path, log_lines=lines)
    live_files_df = Snapshots(lake.log_lines, lake.checkpoints).live_files()
    assert live_files_df.count() == 1000 and largest_task_share(live_files_df) < 0.15


def test_skewed_group_is_ranked_across_tasks(wide_spark):
    df = create_skewed_df(wide_spark, 30_000)
    assert (
        largest_task_share(
            ordering.with_row_number(df, ["key"], ["amount", "id"], "position")
        )
        < 0.15
    )
    assert (
        largest_task_share(
            ordering.with_totals_by_step(df, ["key"], "id", {"sum": "amount"})
        )
        < 0.15
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_standard_window(any_spark, by):
    df = create_skewed_df(any_spark, 120)
    order_by = [F.desc("amount"), "id"]
    window = Window.partitionBy(*by)
    actual_df = ordering.with_running_totals(
        df, by, order_by, {"so_far": "amount"}, {"in_all": "amount"}
    )
    expected_df = df.select(
        "*",
        F.sum("amount").over(window.orderBy(*order_by)),
        F.sum("amount").over(window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    numbered_df = ordering.with_row_number_in_few_groups(df, by, order_by, "position")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.select("*", F.row_number().over(window.orderBy(*order_by)))
    )


def test_previous_value_propagates_across_empty_blocks(any_spark):
    df = create_skewed_df(any_spark, 120)
    value = F.when(F.col("id") % 22 < 2, F.col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = ordering.with_previous_value(df, ["key"], "id", value, "before")
    assert collect_sorted_rows(actual_df, "id", "before") == collect_sorted_rows(
        df.select("id", F.last(value, ignorenulls=True).over(preceding_window))
    )


def test_resolve_roots_follows_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    roots_df = graphs.resolve_roots(
        make_df(spark, chain + cycles, "node int, parent int")
    )
    expected = [(node, 70, 70 - node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert collect_sorted_rows(roots_df, "node", "origin", "hops") == expected


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (999, 999),
    ]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]

    component_ids = {node: node for edge in edges for node in edge if node != 999}
    for _ in range(100):
        for src, dst in (edge for edge in edges if edge[0] != 999):
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    components_df = graphs.connected_components(
        make_df(spark, edges, "node int, neighbour int")
    )
    assert collect_sorted_rows(components_df) == sorted(component_ids.items())


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "test").uri


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
