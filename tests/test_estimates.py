"""Edge-case tests for approximate queries and layout recommendations."""

import json
import random
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from lakesounder.functions.units import GB, MB
from lakesounder.operators import change_model, copies, layouts, walks
from lakesounder.queries import estimates
from lakesounder.queries.cleanup import recommend_table_layout
from tests.comparing import collect_sorted_rows
from tests.lakes import (
    START,
    add,
    commit,
    make_table_detail,
    make_storage_entry,
    make_df,
    to_epoch_millis,
    operation,
    remove,
    make_weekly_runs,
    write_lake,
)
from tests.promises import GUARANTEE_CHECKS


def assert_meets_guarantee(query, lake):
    rows = query(lake.spark, lake.folder).toArrow().to_pylist()
    GUARANTEE_CHECKS[query.__name__](rows, lake.folder)
    return rows


def make_table_entries(location, file_ids):
    return [make_storage_entry(location, f"part-{file_id}", 1) for file_id in file_ids]


@pytest.mark.parametrize(
    "query", [estimates.approx_file_size_quantiles, estimates.approx_files_ever_seen]
)
def test_sketches_stay_accurate_for_a_large_table(spark, tmp_path, query):
    rng = random.Random(5)
    entries = [
        make_storage_entry(
            "t", f"k={i // 3}/part-{i}", int(rng.lognormvariate(15, 3)), run
        )
        for run in (1, 2)
        for i in range(run * 20_000, run * 20_000 + 60_000)
    ]
    assert_meets_guarantee(query, write_lake(spark, tmp_path, storage_entries=entries))


def test_detects_copies_among_large_identical_and_near_duplicate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(copies, "SETS_PER_TILE", 4)
    entries = make_table_entries("part", range(4500))
    for offset in (0, 100, 3000, 5000):
        entries += make_table_entries(f"large {offset}", range(offset, offset + 9000))
    for i in range(20):
        entries += make_table_entries(f"equal {i}", range(-10, 0))
        entries += make_table_entries(f"near {i}", [*range(-30, -20), -100 - i])
    entries += make_table_entries("equal 0/", range(-10, 0))
    rows = assert_meets_guarantee(
        estimates.approx_copied_tables,
        write_lake(spark, tmp_path, storage_entries=entries),
    )
    assert len(rows) >= 190 + 209 + 6


def test_file_shared_by_all_tables_does_not_skew_candidate_buckets(spark, tmp_path):
    entries = []
    for i in range(100):
        entries += make_table_entries(f"lone {i}", ["everywhere", f"own {i}"])
        entries += make_table_entries(f"original {i}", ["everywhere", f"copied {i}"])
        entries += make_table_entries(
            f"copy {i}", ["everywhere", f"copied {i}", f"extra {i}"]
        )
    files_df = walks.listed_files(
        write_lake(spark, tmp_path, storage_entries=entries).entries
    )
    with patch.object(
        copies, "_candidates", wraps=copies._candidates
    ) as candidates_spy:
        assert copies.find_copied_tables(files_df).count() == 100
    for bucketed_df in candidates_spy.call_args.args[:2]:
        assert bucketed_df.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 2


@pytest.mark.parametrize(
    "sizes", [[3.3], [1.0, 2.0, 9.0], [1.0, 1.0001, 1.0002, 1.0003, 9.0]]
)
def test_few_distinct_layouts_each_get_a_cluster(spark, sizes):
    schema = ", ".join(f"{name} double" for name in layouts.FEATURES)
    clustered_df = layouts.cluster_layouts(
        make_df(spark, [(0.1, size, 0.7) for size in sizes + sizes[:1] * 300], schema)
    )
    assert collect_sorted_rows(
        clustered_df.select("cluster_no", "log_file_bytes").distinct()
    ) == list(enumerate(sizes, 1))


def test_features_do_not_leak_data_from_later_runs(small_lake):
    def collect_features(details_df):
        examples_df = change_model.build_change_examples(details_df, small_lake.runs)
        return collect_sorted_rows(examples_df.filter(is_early_run).drop("changed"))

    is_early_run = (
        F.col("run_id") <= collect_sorted_rows(small_lake.runs, "run_id")[3][0]
    )
    assert (
        collect_features(small_lake.details)
        == collect_features(small_lake.details.filter(is_early_run))
        != []
    )


def test_recommendations_reflect_size_skew_and_write_patterns(spark, tmp_path):
    partition_sizes = {
        "tiny": {f"y={year}/m=1/": MB for year in range(4)},
        "fine": {
            f"y={year}/m={month}/": 2 * GB for year in range(2) for month in range(3)
        },
        "too deep": {
            f"y={year}/m={month}/": 200 * MB for year in range(3) for month in range(12)
        },
        "lopsided": {"y=0/m=0/": 90 * GB, "y=1/m=0/": GB},
    }
    details = [
        make_table_detail(
            name,
            location=name,
            partition_columns=["y", "m"],
            size_bytes=sum(sizes.values()),
        )
        for name, sizes in partition_sizes.items()
    ]
    details.append(
        make_table_detail("growing", location="growing/", size_bytes=4000 * GB)
    )
    details.append(
        make_table_detail(
            "unlisted",
            location="unlisted",
            partition_columns=["y", "m"],
            size_bytes=50 * GB,
        )
    )
    details.append(make_table_detail("merged", location="merged", size_bytes=GB))

    columns = [
        {"name": "payload", "type": {"type": "array"}},
        {"name": "day", "type": "date"},
    ]
    log_lines = commit(
        "growing", 0, {"metaData": {"schemaString": json.dumps({"fields": columns})}}
    )
    for day in range(1, 11):
        committed_at = START + timedelta(days=day)
        log_lines += commit(
            "growing", day, operation("WRITE"), add(f"{day}", 5 * GB), at=committed_at
        )
        small_file_adds = [add(f"{day}-{i}", MB) for i in range(5)]
        log_lines += commit(
            "merged",
            day,
            operation("MERGE"),
            remove(f"{day}", size=GB),
            *small_file_adds,
            at=committed_at,
        )

    entries = [
        make_storage_entry(name, f"{folder}f", size)
        for name, sizes in partition_sizes.items()
        for folder, size in sizes.items()
    ]
    entries += make_table_entries("merged", range(60)) + [
        make_storage_entry("merged", "old versions", 9 * GB, modified=1)
    ]
    log_lines += commit("merged", 0, operation("CREATE"))
    raw_tables = {
        "table_details": details,
        "storage_entries": entries,
        "log_lines": log_lines,
    }
    lake = write_lake(spark, tmp_path, profile_runs=make_weekly_runs(1), **raw_tables)
    recommendations_df = recommend_table_layout(spark, lake.folder)
    layout_columns = (
        "partition_advice",
        "recommended_partition_columns",
        "target_file_mb",
    )
    assert collect_sorted_rows(
        recommendations_df,
        "table_name",
        *layout_columns,
        "vacuum_every_days",
        "compact_every_days",
    ) == [
        ("fine", "keep", "y,m", 128, None, None),
        ("growing", "partition", "day", 1024, None, None),
        ("lopsided", "unpartition", "", 128, None, None),
        ("merged", "keep", "", 64, 1, 7),
        ("tiny", "unpartition", "", 128, None, None),
        ("too deep", "coarsen", "y", 128, None, None),
        ("unlisted", "unknown", "y,m", 128, None, None),
    ]
    for flag in ("vacuum_now", "compact_now"):
        assert collect_sorted_rows(recommendations_df.filter(flag), "table_name") == [
            ("merged",)
        ]


def test_vacuum_is_not_recommended_when_another_table_references_the_files(
    spark, tmp_path
):
    old_timestamp = START - timedelta(days=60)
    log_lines = commit("s3://outer", 0, add("f", 1), at=old_timestamp) + commit(
        "s3://outer/in", 0, add("f", GB), at=old_timestamp
    )
    for root in "s3://lender", "s3://loner":
        log_lines += commit(
            root, 0, add("old", GB), add("f", 1), at=old_timestamp
        ) + commit(root, 1, remove("old"), at=old_timestamp)
    log_lines += commit("s3://clone", 0, add("s3://lender/old", GB))
    file_by_table = {"outer": "in/f", "lender": "old", "loner": "old"}
    lake = write_lake(
        spark,
        tmp_path,
        profile_runs=make_weekly_runs(3),
        table_details=[
            make_table_detail(
                name, run, catalog=name, location=f"s3://{name}", size_bytes=1
            )
            for run, name in enumerate(file_by_table, 1)
        ],
        storage_entries=[
            make_storage_entry(
                f"s3://{name}", path, GB, modified=to_epoch_millis(old_timestamp)
            )
            for name, path in file_by_table.items()
        ],
        log_lines=log_lines,
    )
    columns = (
        "table_name",
        "vacuum_now",
        "vacuum_every_days",
        "deletable_bytes",
        "endangered_files",
    )
    assert collect_sorted_rows(
        recommend_table_layout(spark, lake.folder), *columns
    ) == [
        ("lender", False, None, 0, 1),
        ("loner", True, 1, GB, 0),
        ("outer", False, None, 0, 1),
    ]


def test_recommends_date_partitioning_for_fast_growing_table_with_timestamp_column(
    spark, tmp_path
):
    log_lines = []
    for data_type in "timestamp", "string":
        schema = json.dumps({"fields": [{"name": "at", "type": data_type}]})
        log_lines += commit(
            data_type, 0, {"metaData": {"schemaString": schema}}
        ) + commit(data_type, 1, add("f", 50_000 * GB))
    details = [
        make_table_detail(data_type, location=data_type, size_bytes=50_000 * GB)
        for data_type in ("timestamp", "string")
    ]
    recommendations_df = recommend_table_layout(
        spark,
        write_lake(spark, tmp_path, table_details=details, log_lines=log_lines).folder,
    )
    assert collect_sorted_rows(
        recommendations_df,
        "table_name",
        "partition_advice",
        "recommended_partition_columns",
    ) == [
        ("string", "unknown", ""),
        ("timestamp", "partition", "date(at)"),
    ]
