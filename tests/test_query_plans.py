"""Physical plan regression tests for the most used reports: columns scanned, shuffle counts and parse counts."""

import re

import pytest

from lakesounder.operators import logs
from lakesounder.queries import all_queries, files, partitions, tables
from lakesounder.sources.log_actions import parse_actions
from tests.comparing import plan_text, collect_sorted_rows
from tests.lakes import make_storage_entry, write_lake


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (files.file_stats, 1),
        (files.storage_footprint, 2),
        (partitions.partition_count, 2),
    ],
)
def test_file_reports_prune_columns_and_limit_shuffles(
    spark, small_lake, plan_of, query, expected
):
    plan = plan_of(query(spark, small_lake.folder))
    assert get_scanned_columns(plan) == {"table_path", "run_id", "path", "size_bytes"}
    assert count_shuffles(plan) == expected
    assert "SortAggregate" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "most"),
    {
        "profile_table": 44,
        "files_by_size": 12,
        "describe_table": 12,
        "snapshot_history": 14,
        "storage_breakdown": 13,
    }.items(),
)
def test_expensive_reports_stay_within_job_limit(spark, small_lake, name, most):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    first_job_id = scheduler.nextJobId()
    all_queries()[name](spark, small_lake.folder).write.format("noop").mode(
        "overwrite"
    ).save()
    # AQE may add a job when it switches to a broadcast join, depending on which side finishes first.
    assert scheduler.nextJobId() - first_job_id <= most + 1


def test_table_stats_pushes_down_error_filter_and_prunes_wide_columns(
    spark, small_lake, plan_of
):
    plan = plan_of(tables.table_stats(spark, small_lake.folder))
    assert "PushedFilters: [IsNull(error)]" in plan
    assert not get_scanned_columns(plan) & {"description", "properties"}


def test_top_tables_applies_partial_limit_before_shuffle(spark, small_lake, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        tables.top_tables_per_database(spark, small_lake.folder)
    )


def test_log_lines_are_parsed_once_despite_downstream_filters(small_lake, plan_of):
    plan = plan_of(logs.live_files(parse_actions(small_lake.read("log_lines"))))
    assert plan.count("from_json(") == count_shuffles(plan) == 1


def test_file_churn_buffers_files_only_in_bounded_tasks(small_task_spark, tmp_path):
    file_ids_by_run = {1: range(600), 2: range(200, 800), 4: range(800)}
    entries = [
        make_storage_entry("t", f"f{i}", 2 + (i == 300) * run, run)
        for run in file_ids_by_run
        for i in file_ids_by_run[run]
    ]
    churn_df = files.file_churn(
        small_task_spark,
        write_lake(small_task_spark, tmp_path, storage_entries=entries).folder,
    )
    file_shuffles = re.findall(
        r"Exchange hashpartitioning\(_piece#\d+L, (\d+)\).*\n\W*(\w+)",
        plan_text(churn_df),
    )
    assert file_shuffles == [("20", "Project")]
    assert collect_sorted_rows(churn_df) == [
        ("t", 2, 1, 200, 400, 200, 400, 1, 399),
        ("t", 4, 2, 200, 400, 0, 0, 1, 599),
    ]
