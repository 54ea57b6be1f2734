"""Profiling real catalog tables and real folders. The transaction logs are made up, and written by hand."""

import json
import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakesounder.cli import main
from lakesounder.operators.snapshots import Snapshots
from lakesounder.plans.collection import collect_run
from lakesounder.plans.stored_logs import StoredLogs
from lakesounder.plans.stored_profile import STORED_REPORTS, profile_stored_tables
from lakesounder.plans.table_profile import UnknownTableError
from lakesounder.queries.cleanup import storage_breakdown
from lakesounder.queries.tables import catalog_changes
from lakesounder.sources import log_files
from lakesounder.sources.lake import Lake
from tests.comparing import collect_sorted_rows
from tests.lakes import add, make_df, remove
from tests.log_folders import (
    CHECKPOINT_SCHEMA,
    log_file_path,
    write_checkpoint,
    write_commit,
)

METADATA = {
    "metaData": {
        "id": "made-up",
        "partitionColumns": [],
        "configuration": {"tier": "gold"},
        "createdTime": 1,
    }
}


def describe(spark, roots):
    return StoredLogs(
        make_df(spark, [(str(root),) for root in roots], "location string")
    ).describe()


def test_stored_and_archived_logs_produce_same_table_details(
    spark, small_lake, tmp_path
):
    local_root = F.concat(F.lit(f"{tmp_path}/"), F.md5("table_root"))
    log_lines_df, checkpoints_df = (
        df.withColumn("table_root", local_root)
        for df in (small_lake.log_lines, small_lake.checkpoints)
    )
    commits_df = log_lines_df.groupBy(
        "table_root", "version", F.unix_millis("committed_at")
    ).agg(F.collect_list("line"))
    for root, version, commit_millis, lines in commits_df.collect():
        os.utime(
            write_commit(tmp_path / root, version, *lines),
            ns=(0, commit_millis * 10**6),
        )
    actions_by_shard = defaultdict(list)
    for (
        root,
        version,
        shard,
        shard_count,
        add_file,
        metadata,
        protocol,
    ) in checkpoints_df.collect():
        actions_by_shard[root, version, shard, shard_count].append(
            {
                "add": add_file and (add_file.path, add_file.size, None),
                "metaData": metadata
                and (
                    *metadata[:3],
                    json.loads(metadata.configuration),
                    metadata.created_time,
                ),
                "protocol": protocol and tuple(protocol),
            }
        )
    for (root, version, shard, shard_count), actions in actions_by_shard.items():
        write_checkpoint(tmp_path / root, version, actions, shard, shard_count)

    expected_df = Snapshots(log_lines_df, checkpoints_df).describe()
    assert actions_by_shard
    assert collect_sorted_rows(
        describe(spark, tmp_path.iterdir()).drop("properties")
    ) == collect_sorted_rows(expected_df.drop("properties"))


def test_corrupt_logs_report_errors_instead_of_incorrect_sizes(spark, tmp_path):
    write_checkpoint(
        tmp_path / "trimmed", 5, [METADATA, add("a", 1), add("b", 2), remove("old")]
    )
    write_commit(tmp_path / "trimmed", 6, remove("a"), add("c", 4))
    write_checkpoint(tmp_path / "trimmed", 6, [add("half", 100)], shard_count=2)
    log_file_path(tmp_path / "trimmed", "_last_checkpoint").write_text("{}")
    for name in ("gap", "cut", "blank", "garbled", "newer", "torn"):
        write_commit(tmp_path / name, 0, METADATA, add("a", 1))
    write_commit(tmp_path / "gap", 2, add("b", 1))
    write_commit(tmp_path / "cut", 1, '{"add": {"pa')
    write_commit(tmp_path / "blank", 1)
    write_commit(tmp_path / "garbled", 1).write_bytes(b"\xff\xfe")
    write_commit(
        tmp_path / "newer",
        1,
        {"protocol": {"minReaderVersion": 3, "minWriterVersion": 7}},
    )
    write_commit(tmp_path / "torn", 1, add("b", 1))
    for name in ("torn", "only torn"):
        write_checkpoint(tmp_path / name, 1, []).write_bytes(b"PAR1")
    for name in ("plain", "looped"):
        (tmp_path / name).mkdir()
    (tmp_path / "single file").touch()
    (tmp_path / "looped" / "_delta_log").symlink_to("_delta_log")

    details_by_table = {
        row.table_root.rpartition("/")[2]: row
        for row in describe(spark, tmp_path.iterdir()).collect()
    }
    assert details_by_table.pop("looped").error.startswith("unreadable: OSError")
    assert {
        name: (row.error, row.size_bytes) for name, row in details_by_table.items()
    } == {
        "trimmed": (None, 6),
        "gap": ("gap", None),
        "cut": ("malformed", None),
        "blank": ("malformed", None),
        "garbled": ("malformed", None),
        "newer": ("protocol", None),
        "torn": ("gap", None),
        "only torn": ("gap", None),
    }
    assert json.loads(details_by_table["trimmed"].properties) == {"tier": "gold"}


def test_large_log_files_are_split_across_tasks_without_missing_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(log_files, "SPLIT_BYTES", 83)
    actions = [add("é" * (i % 40), i) for i in range(100)]
    write_commit(tmp_path, 1, *actions)
    pq.write_table(
        pa.Table.from_pylist(actions, CHECKPOINT_SCHEMA),
        write_checkpoint(tmp_path, 0, []),
        row_group_size=30,
    )
    log_files_df = log_files.find_log_files(
        make_df(spark, [(str(tmp_path),)], "location string")
    ).files
    assert collect_sorted_rows(log_files.read_commits(log_files_df), "line") == sorted(
        (json.dumps(action),) for action in actions
    )
    assert collect_sorted_rows(
        log_files.read_checkpoints(log_files_df), "add_file.size"
    ) == [(i,) for i in range(100)]


@pytest.fixture
def database(spark, tmp_path, database_name):
    """Create a partitioned Parquet table, a view, and a table whose Delta log marks one of two data files as removed."""
    spark.sql(f"CREATE DATABASE {database_name} LOCATION '{tmp_path}/ware house'")
    df = spark.range(6000, numPartitions=1).withColumn(
        "k", F.nullif(F.col("id") % 3, F.lit(0))
    )
    df.write.partitionBy("k").saveAsTable(f"{database_name}.plain")
    spark.sql(f"CREATE VIEW {database_name}.a_view AS SELECT 1 AS one")

    delta_root = tmp_path / "logged"
    write_commit(
        delta_root, 0, METADATA, add("old.parquet", 10), add("new.parquet", 20)
    )
    write_commit(delta_root, 1, remove("old.parquet"))
    for name in ("old.parquet", "new.parquet"):
        pq.write_table(pa.table({"id": [1, 2]}), delta_root / name)
    spark.sql(
        f"CREATE TABLE {database_name}.logged (id bigint) USING parquet LOCATION '{delta_root}'"
    )
    return database_name


def test_profiles_stored_tables_by_name(spark, tmp_path, database):
    profile = profile_stored_tables(spark, database, ["plain", "logged"])
    delta_row, parquet_row = collect_sorted_rows(profile.overview)
    data_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "ware house" / "plain").rglob("*.parquet")
    )
    assert parquet_row == (
        "plain",
        "parquet",
        6000,
        0.01,
        1,
        3,
        3,
        data_bytes,
        4,
        data_bytes,
    )
    assert delta_row[:-1] == ("logged", "delta", 2, 0.0, 0, 0, 1, 20, 4)
    assert profile.reports.files_by_size.count() == 8
    assert spark.catalog.currentDatabase() == "default"

    with pytest.raises(UnknownTableError, match="a_view"):
        profile_stored_tables(spark, database, ["plain", "a_view"])


def test_reports_for_newer_delta_protocol_are_output_and_saved_when_other_tables_fail(
    spark, tmp_path, database, inventory
):
    newer_protocol_root = tmp_path / "newer"
    symlink_loop_root = tmp_path / "looped"
    for path, row_count in {"k=1/old": 5, "k=1/new": 3, "k=2/f": 1}.items():
        (newer_protocol_root / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"id": range(row_count)}), newer_protocol_root / path)
    write_commit(
        newer_protocol_root,
        0,
        {"protocol": {"minReaderVersion": 2}},
        METADATA,
        add("k=1/old", 1),
        add("k=2/f", 1),
    )
    write_commit(newer_protocol_root, 1, remove("k=1/old"), add("k=1/new", 1))
    symlink_loop_root.mkdir()
    for root in newer_protocol_root, symlink_loop_root:
        spark.sql(
            f"CREATE TABLE {database}.{root.name} (id bigint) USING parquet LOCATION '{root}'"
        )
    (symlink_loop_root / "_delta_log").symlink_to("_delta_log")

    inventory_args = [
        "--inventory",
        inventory.folder,
        "--inventory-database",
        inventory.database,
        "--skip-unreadable",
    ]
    output_args = ["--report", "partition_skew", "--output", str(tmp_path / "skew")]
    main(
        [
            "profile-live",
            database,
            "newer",
            "looped",
            "unknown",
            *inventory_args,
            *output_args,
        ]
    )
    skew_df = spark.read.parquet(str(tmp_path / "skew"))
    assert collect_sorted_rows(
        skew_df, "sub_path", "files_per_partition", "sort_position"
    ) == [("k=1", 2, 1), ("k=2", 1, 2)]

    saved_reports = {
        name: spark.table(f"{inventory.database}.live_{name}")
        for name in STORED_REPORTS
    }
    assert collect_sorted_rows(saved_reports["partition_skew"]) == collect_sorted_rows(
        skew_df
    )
    assert [
        row[:7] for row in collect_sorted_rows(saved_reports["partition_rows"])
    ] == [
        ("newer", "k=1", "delta", 2, 4, 3, 8),
        ("newer", "k=2", "delta", 2, 4, 1, 1),
    ]
    errors = dict(collect_sorted_rows(saved_reports["errors"], "table_name", "error"))
    assert errors.keys() == {"looped", "unknown"} and errors["looped"].startswith(
        "transaction log: unreadable"
    )


def test_cli_collects_and_profiles_live_catalog_end_to_end(spark, tmp_path, database):
    def run_cli(*args):
        output_path = tempfile.mkdtemp(dir=tmp_path) + "/result"
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    lake = Lake(spark, str(tmp_path / "raw"))
    run_cli("collect", lake.folder, "--database", database, "--depth", "names")
    assert collect_sorted_rows(run_cli("profile-catalog", lake.folder, "--all")) == [
        ("spark_catalog", database, 3, 1)
    ]
    assert lake.details.isEmpty()

    run_id = (
        run_cli("collect", lake.folder, "--database", database, "--depth", "details")
        .first()
        .run_id
    )
    largest_tables_df = run_cli(
        "profile-database", lake.folder, "--since-run", str(run_id)
    )
    assert collect_sorted_rows(largest_tables_df, "sort_position", "table_name") == [
        (1, "logged"),
        (2, "plain"),
    ]
    assert run_cli(
        "profile-table", lake.folder, "--table", "spark_catalog", database, "plain"
    ).isEmpty()
    assert collect_sorted_rows(
        run_cli("profile-live", database, "plain"), "row_count"
    ) == [(6000,)]


def test_reports_reflect_collected_runs(spark, tmp_path, database):
    lake = Lake(spark, str(tmp_path / "raw"))
    collect_run(lake, database=database, skip_unchanged=True)
    assert collect_sorted_rows(
        lake.details, "table_name", "format", "num_files", "error"
    ) == [
        ("a_view", None, None, "not a table: view"),
        ("logged", "delta", 1, None),
        ("plain", "parquet", None, None),
    ]
    breakdown_df = storage_breakdown(spark, lake.folder)
    assert collect_sorted_rows(breakdown_df, "category", "file_count") == [
        ("live", 1),
        ("log", 2),
        ("removed", 1),
    ]

    spark.sql(f"DROP VIEW {database}.a_view")
    second_run_id = collect_run(lake, database=database, skip_unchanged=True)
    changes_df = catalog_changes(spark, lake.folder)
    assert collect_sorted_rows(changes_df, "run_id", "table_name", "change_type") == [
        (second_run_id, "a_view", "dropped")
    ]
    assert lake.log_lines.count() == 4
    rescanned_paths = collect_sorted_rows(
        lake.entries.filter(F.col("run_id") == second_run_id)
        .select("table_path")
        .distinct()
    )
    assert [path.rpartition("/")[2] for (path,) in rescanned_paths] == ["plain"]

    with pytest.raises(LookupError):
        collect_run(lake, database="no_such_database")
