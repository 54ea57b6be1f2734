"""The rules for reading transaction logs, on made-up logs that are short enough to follow by hand."""

from datetime import timedelta

import pytest

from lakesounder.operators.snapshots import Snapshots
from lakesounder.queries import cleanup, logs
from tests.comparing import collect_sorted_rows
from tests.lakes import (
    START,
    add,
    commit,
    make_storage_entry,
    to_epoch_millis,
    operation,
    remove,
    make_weekly_runs,
    write_lake,
)

SOURCE = "s3://lake/source"
CLONE = "s3://lake/clone"
NESTED = "s3://lake/source/nested"


def days_ago(days):
    return START - timedelta(days=days)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    initial_adds = [
        add("a%20b", 1),
        add("lent", 2),
        add("old", 4),
        add("recent", 8),
        add("vacuumed", 16),
    ]
    lines = [
        *commit(SOURCE, 0, operation("WRITE"), *initial_adds, at=days_ago(40)),
        *commit(SOURCE, 1, remove("vacuumed"), remove("never added"), at=days_ago(30)),
        *commit(
            SOURCE,
            2,
            operation("DELETE"),
            remove("lent"),
            remove("old", size=4),
            at=days_ago(8),
        ),
        *commit(
            SOURCE,
            3,
            operation("MERGE"),
            remove("a%20b"),
            add("a%20b", 32),
            remove("recent"),
            at=days_ago(7),
        ),
        *commit(
            CLONE,
            0,
            operation("CLONE", source=SOURCE),
            add(f"{SOURCE}/lent", 2),
            add(f"{SOURCE}/a%20b", 1),
        ),
        *commit(NESTED, 5, add("needed", 64)),
    ]
    stored_paths = [
        "a b",
        "lent",
        "old",
        "recent",
        "stray",
        "nested/needed",
        "_delta_log/0.json",
        "_tmp/x",
    ]
    entries = [
        make_storage_entry(SOURCE, path, 1, modified=to_epoch_millis(days_ago(50)))
        for path in stored_paths
    ] + [make_storage_entry(SOURCE, "ageless", 1)]
    lake_dir = tmp_path_factory.mktemp("logs")
    return write_lake(
        spark,
        lake_dir,
        profile_runs=make_weekly_runs(1),
        log_lines=lines,
        storage_entries=entries,
    )


def get_source_table_rows(query, lake, *columns):
    return collect_sorted_rows(
        query(lake.spark, lake.folder).filter(f"table_root = '{SOURCE}'"), *columns
    )


def test_add_overrides_remove_in_same_commit_and_unmatched_remove_is_ignored(lake):
    assert get_source_table_rows(
        logs.snapshot_history, lake, "version", "operation", "num_files", "size_bytes"
    ) == [
        (0, "WRITE", 5, 31),
        (1, None, 4, 15),
        (2, "DELETE", 2, 9),
        (3, "MERGE", 1, 32),
    ]


def test_remove_without_size_uses_size_of_previous_add(lake):
    churn = get_source_table_rows(
        logs.write_churn_by_operation, lake, "operation", "bytes_removed"
    )
    assert churn == [("DELETE", 6), ("MERGE", 9), ("UNKNOWN", 16), ("WRITE", 0)]


def test_describe_table_filters_to_single_table(spark, lake):
    details_df = logs.describe_table(spark, lake.folder, f"{SOURCE}/")
    assert collect_sorted_rows(details_df, "table_root", "version", "size_bytes") == [
        (SOURCE, 3, 32)
    ]


def test_vacuum_retains_files_referenced_by_clones_and_damaged_nested_logs(spark, lake):
    vacuum_candidates = collect_sorted_rows(
        cleanup.vacuum_dry_run(spark, lake.folder), "path", "reason"
    )
    assert vacuum_candidates == [
        (f"{SOURCE}/old", "removed"),
        (f"{SOURCE}/stray", "untracked"),
    ]


def test_reports_clone_references_to_files_removed_from_source(spark, lake):
    assert collect_sorted_rows(logs.borrowed_files(spark, lake.folder)) == [
        (CLONE, SOURCE, 2, 3, 1, 2)
    ]


def test_storage_group_counts_shared_file_once_at_max_size(spark, lake):
    groups = collect_sorted_rows(logs.shared_storage_groups(spark, lake.folder))
    assert groups == [(CLONE, CLONE, 2, 3, 34), (SOURCE, CLONE, 2, 32, 34)]


def test_time_travel_ends_at_last_version_referencing_deleted_file(spark, lake):
    assert collect_sorted_rows(cleanup.time_travel_horizon(spark, lake.folder)) == [
        (CLONE, None, 0, 0, 0, 0, "intact"),
        (SOURCE, 1, 3, 1, 1, 0, "trimmed"),
        (NESTED, None, None, None, None, None, "damaged_log"),
    ]


def test_checkpoint_audit_detects_mismatches_with_log(spark, tmp_path):
    lines = commit(
        "t", 0, *(add(path, 1) for path in ("agreed", "omitted", "resized", "revived"))
    )
    lines += commit("t", 1, remove("revived")) + commit("t", 2, remove("agreed"))
    shard = {"table_root": "t", "version": 1, "shard": 1, "shard_count": 1}
    checkpoint_rows = [
        {**shard, "add_file": (path, size, 0)}
        for path, size in (("agreed", 1), ("resized", 2), ("revived", 1))
    ]
    lake = write_lake(spark, tmp_path, log_lines=lines, log_checkpoints=checkpoint_rows)
    assert collect_sorted_rows(logs.checkpoint_audit(spark, lake.folder)) == [
        ("t", 1, 1, 1, 1, 1)
    ]


def test_replay_from_checkpoint_matches_replay_from_version_zero(sample_lake):
    from_zero_df = (
        Snapshots(sample_lake.log_lines, sample_lake.checkpoints.limit(0))
        .describe()
        .filter("error IS NULL")
    )
    from_checkpoint_df = (
        Snapshots(sample_lake.log_lines, sample_lake.checkpoints)
        .describe()
        .filter("error IS NULL")
    )
    columns = (
        "table_root",
        "version",
        "num_files",
        "size_bytes",
        "id",
        "last_modified",
    )
    assert (
        set()
        < set(collect_sorted_rows(from_zero_df, *columns))
        < set(collect_sorted_rows(from_checkpoint_df, *columns))
    )
