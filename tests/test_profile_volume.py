"""Tests for the shuffle and write volume of the table profile."""

from itertools import groupby

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from lakesounder.inventory import Inventory, saves
from lakesounder.operators import walks
from lakesounder.plans.table_profile import TableProfile, profile_tables
from lakesounder.scaling.joins import BROADCAST_SETTING, Lookup
from lakesounder.scaling.skew import ROWS_PER_KEY_SETTING
from lakesounder.sources.schemas import WALK_KEY
from tests.comparing import plan_text, collect_sorted_rows
from tests.lakes import make_table_detail, make_storage_entry, write_lake

RUNS = (1, 2, 3)
FILES = [
    (f"t{table}", f"k=1/f{file}", file % 7)
    for table in range(20)
    for file in range(100 if table == 0 else 5)
]


@pytest.fixture
def lake(small_task_spark, tmp_path):
    details = [
        make_table_detail(table, run, location=table)
        for table in {file[0] for file in FILES}
        for run in RUNS
    ]
    entries = [
        make_storage_entry(*file, run)
        for run in RUNS
        for file in [*FILES, ("undescribed", "f", 1)]
    ]
    return write_lake(
        small_task_spark, tmp_path, table_details=details, storage_entries=entries
    )


def test_walk_filter_avoids_shuffle_when_lookup_exceeds_broadcast_threshold(lake):
    lake.spark.conf.set(BROADCAST_SETTING, "500")
    walk_lookup = Lookup(
        lake.details.selectExpr("location AS table_path", "run_id"), WALK_KEY
    )
    filtered_df = walks.filter_by_many_walks(
        walks.listed_files(lake.entries), walk_lookup
    )
    assert (
        not walk_lookup.fits_broadcast
        and "Exchange hashpartitioning" not in plan_text(filtered_df)
    )
    expected = sorted((*file, run) for file in FILES for run in RUNS)
    assert (
        collect_sorted_rows(
            filtered_df, "table_path", "relative_path", "size_bytes", "run_id"
        )
        == expected
    )


def test_materialized_listing_colocates_runs_of_each_file_in_bounded_partitions(lake):
    part_uris = TableProfile.pin(lake.details, lake.entries).files.inputFiles()
    parts = [
        parquet.read_table(uri, columns=["table_path", "relative_path"]).to_pylist()
        for uri in part_uris
    ]
    assert [len(list(runs)) for part in parts for _, runs in groupby(part)] == [
        len(RUNS)
    ] * len(FILES)
    assert max(map(len, parts)) < 200


@pytest.mark.parametrize("rows_per_key", ["30", "200"])
def test_size_ranks_are_consecutive_across_tasks(lake, rows_per_key):
    lake.spark.conf.set(ROWS_PER_KEY_SETTING, rows_per_key)
    sorted_files = sorted(
        (-size, f"{table}/{path}", table) for table, path, size in FILES
    )
    expected = [
        (run, path, rank, sum(file[2] == table for file in sorted_files[:rank]))
        for run in RUNS
        for rank, (_, path, table) in enumerate(sorted_files, 1)
    ]
    report_df = TableProfile.pin(lake.details, lake.entries).files_by_size
    assert collect_sorted_rows(
        report_df, "run_id", "path", "sort_position", "table_position"
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", ["100", "100000"])
def test_saving_all_walks_reuses_materialized_listing(
    small_task_spark, tmp_path, monkeypatch, broadcast_bytes
):
    small_task_spark.conf.set(BROADCAST_SETTING, broadcast_bytes)
    entries = [make_storage_entry("t", "f", 1)] * 3 + [
        make_storage_entry("t", "f", 2, run=2),
        make_storage_entry("u", "f", 3),
        make_storage_entry("t", "g", 4, run=None),
    ]
    lake = write_lake(
        small_task_spark,
        tmp_path,
        table_details=[make_table_detail("t", location="t")],
        storage_entries=entries,
    )
    saved_rows = []
    monkeypatch.setattr(
        saves,
        "save_file_stats",
        lambda _, df, step: saved_rows.extend(
            collect_sorted_rows(df, "path", "size_bytes")
        ),
    )
    monkeypatch.setattr(TableProfile, "deliver", lambda *_: None)
    profile_tables(lake, Inventory.scratch(lake.spark), only_described=False)
    assert saved_rows == [("t/f", 1), ("t/f", 2), ("t/g", 4), ("u/f", 3)]


def test_ranking_uses_one_task_per_small_table_and_multiple_for_large_table(lake):
    report_df = TableProfile.pin(lake.details, lake.entries).files_by_size
    rows = report_df.withColumn("task", F.spark_partition_id()).collect()
    tasks_by_table = {
        table: {row.task for row in rows if row.table_path == table}
        for table, _, _ in FILES
    }
    assert len(tasks_by_table.pop("t0")) > 1
    assert {len(task_ids) for task_ids in tasks_by_table.values()} == {1}
