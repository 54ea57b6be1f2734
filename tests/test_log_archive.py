"""Collecting made-up transaction logs from real folders into the archive."""

import os
from unittest.mock import patch

import pytest

from lakesounder.plans import log_archive
from lakesounder.plans.collection import collect_run
from lakesounder.plans.log_archive import archive_logs, describe_archive
from lakesounder.queries.cleanup import vacuum_dry_run
from lakesounder.scaling.frames import create_local_df
from lakesounder.sources.lake import Lake
from lakesounder.sources.schemas import LOG_LINES, SCHEMAS
from tests.comparing import plan_text, collect_sorted_rows
from tests.crashes import SimulatedCrash
from tests.lakes import add, commit, make_df, remove
from tests.log_folders import write_checkpoint, write_commit


def make_metadata_action(table_id):
    return {"metaData": {"id": table_id}}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "raw"))


def collect(lake, table_dirs):
    """Archive the logs and return (commits, new commits, error, bytes) per table, plus the table roots that failed."""
    collection = archive_logs(
        lake,
        make_df(
            lake.spark,
            [(str(table_dir),) for table_dir in table_dirs],
            "location string",
        ),
    )
    columns = ("table_root", "commits", "new_commits", "error", "size_bytes")
    stats = collect_sorted_rows(describe_archive(lake, collection.run_id), *columns)
    return {
        root.rpartition("/")[2]: tuple(rest) for root, *rest in stats
    }, collect_sorted_rows(collection.failures, "table_root")


def test_archives_only_new_or_replaced_files_and_handles_recreated_tables(
    lake, tmp_path
):
    table_dirs = [
        tmp_path / name for name in ("late", "mended", "trimmed", "reborn", "blocked")
    ]
    late_dir, repaired_dir, truncated_dir, recreated_dir, unreadable_dir = table_dirs
    first_commits = {
        table_dir: write_commit(table_dir, 0, make_metadata_action("old"), add("a", 1))
        for table_dir in table_dirs[:-1]
    }
    write_commit(
        late_dir, 2, {"protocol": {"minReaderVersion": 3, "minWriterVersion": 7}}
    )
    write_commit(repaired_dir, 1, '{"add": {"pa')
    unreadable_dir.mkdir()
    (unreadable_dir / "_delta_log").touch()
    assert collect(lake, table_dirs) == (
        {
            "late": (2, 2, "gap", None),
            "mended": (2, 2, "malformed", None),
            "trimmed": (1, 1, None, 1),
            "reborn": (1, 1, None, 1),
        },
        [(str(unreadable_dir),)],
    )

    for table_dir in late_dir, repaired_dir, truncated_dir:
        write_commit(table_dir, 1, add("b", 2))
    for table_dir in truncated_dir, recreated_dir:
        first_commits[table_dir].unlink()
    write_checkpoint(recreated_dir, 1, [make_metadata_action("new"), add("c", 4)])
    write_commit(recreated_dir, 2, add("d", 8))
    assert collect(lake, table_dirs)[0] == {
        "late": (3, 1, None, 3),
        "mended": (2, 1, None, 3),
        "trimmed": (2, 1, None, 3),
        "reborn": (1, 1, None, 12),
    }


def test_log_in_storage_supersedes_externally_archived_lines(spark, lake, tmp_path):
    old_log = commit(str(tmp_path / "t"), 0, add("a", 1)) + commit(
        str(tmp_path / "t"), 1, remove("b")
    )
    create_local_df(spark, old_log, LOG_LINES).write.parquet(lake.path_of("log_lines"))
    write_commit(tmp_path / "t", 0, add("b", 2))
    assert collect(lake, [tmp_path / "t"]) == ({"t": (1, 1, None, 2)}, [])


def test_interrupted_collection_leaves_no_partial_data(lake, tmp_path):
    write_commit(tmp_path / "t", 0, add("a", 1), add("b", 2))
    with pytest.raises(SimulatedCrash), patch.object(
        log_archive, "_made_anew", side_effect=SimulatedCrash
    ):
        collect(lake, [tmp_path / "t"])
    assert lake.log_lines.count() == 0
    assert collect(lake, [tmp_path / "t"]) == ({"t": (1, 1, None, 3)}, [])
    assert lake.log_lines.count() == 2


def test_vacuum_retains_live_files_of_recreated_table(
    spark, lake, tmp_path, database_name
):
    root = tmp_path / "t"
    old_log = [
        write_commit(root, 0, add("old", 1), add("live", 1)),
        write_commit(root, 1, remove("live")),
    ]
    for file in [root / "old", root / "live", *old_log]:
        file.touch()
        os.utime(file, (1e9, 1e9))
    spark.sql(f"CREATE DATABASE {database_name}")
    spark.sql(
        f"CREATE TABLE {database_name}.t (id bigint) USING parquet LOCATION '{root}'"
    )
    collect_run(lake, database=database_name)

    for file in old_log:
        file.unlink()
    write_commit(root, 0, add("live", 1))
    collect_run(lake, database=database_name)
    vacuum_candidates = collect_sorted_rows(
        vacuum_dry_run(spark, lake.folder), "path", "reason"
    )
    assert [
        (path.rpartition("/")[2], reason) for path, reason in vacuum_candidates
    ] == [("old", "untracked")]


def test_log_lines_are_aggregated_by_commit_before_sorting(spark):
    adds = [add(f"f{i}", 1) for i in range(50)]
    lines_df = create_local_df(
        spark,
        commit("t", 0, make_metadata_action("a"), make_metadata_action("b"), *adds)
        + commit("t", 1, *adds),
        LOG_LINES,
    )
    shard = {"table_root": "t", "version": 1, "shard": 1, "shard_count": 1}
    checkpoints_df = create_local_df(
        spark, [shard, {**shard, "meta_data": {"id": "b"}}], SCHEMAS["log_checkpoints"]
    )
    table_ids_df = log_archive._extract_table_ids(lines_df, checkpoints_df)
    assert "Sort" not in plan_text(table_ids_df).rpartition("Exchange")[2]
    assert collect_sorted_rows(table_ids_df) == [
        ("t", 0, False, "b", True),
        ("t", 1, False, None, True),
        ("t", 1, True, "b", True),
    ]
