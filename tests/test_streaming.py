from collections import Counter
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakesounder.inventory import Inventory, SavedTable, saves
from lakesounder.inventory.partitioning import partition_by_group
from lakesounder.scaling.frames import create_local_df
from lakesounder.sources.schemas import RAW_TABLES
from lakesounder.streaming import logs, profiles
from lakesounder.streaming.runner import (
    row_digest,
    filter_unseen_rows,
    follow,
    read_raw_stream,
    replay,
)
from tests.comparing import collect_sorted_rows
from tests.crashes import crash_at_save
from tests.lakes import (
    START,
    add,
    commit,
    make_table_detail,
    make_storage_entry,
    remove,
    write_lake,
)


@pytest.fixture
def deliver(spark, inventory, tmp_path):
    """Return a function that appends rows to the stream source and runs a job with a reopened inventory."""

    def append_and_run(job, rows=()):
        source_dir = str(tmp_path / "feed")
        if rows:
            create_local_df(spark, rows, RAW_TABLES[job.source]).write.mode(
                "append"
            ).parquet(source_dir)
        follow(
            job, read_raw_stream(spark, source_dir, job.source), inventory.reopened()
        ).awaitTermination()

    return append_and_run


def minutes_after_start(minutes):
    return START + timedelta(minutes=minutes)


def test_stale_or_failed_table_details_are_ignored(inventory, deliver):
    job = profiles.TableStatsStream()
    deliver(job, [make_table_detail("t", 2, size_bytes=20)])
    deliver(
        job,
        [
            make_table_detail("t", 1, size_bytes=10),
            make_table_detail("t", 3, error="denied"),
            make_table_detail("u", 1),
        ],
    )
    assert collect_sorted_rows(
        inventory.table(saves.TABLE_STATS).read(), "table_name", "size_bytes"
    ) == [("t", 20), ("u", None)]


@pytest.mark.parametrize(
    ("save_number", "after_commit"), [(1, False), (1, True), (2, True)]
)
def test_newer_walk_supersedes_older_regardless_of_arrival_order(
    inventory, deliver, save_number, after_commit
):
    job = profiles.FootprintStream()
    deliver(job, [make_storage_entry("t", "k=0/old", 100, run=1)])
    with pytest.raises(StreamingQueryException), crash_at_save(
        save_number, after_commit
    ):
        deliver(
            job,
            [
                make_storage_entry("t", "k=1/a", 1, run=2),
                make_storage_entry("t", "_delta_log/0.json", 2, run=2),
            ],
        )
    deliver(
        job,
        [
            make_storage_entry("t", "k=1/a", 1, run=2),
            make_storage_entry("t", "k=1/b", 4, run=2),
            make_storage_entry("t", "k=9/late", 100, run=1),
        ],
    )
    assert collect_sorted_rows(inventory.table(profiles.FOOTPRINT).read()) == [
        ("t", 2, 3, 7, 2, 1)
    ]
    assert (
        collect_sorted_rows(inventory.table(profiles.COUNTED_ENTRIES).read(), "run_id")
        == [(2,)] * 4
    )


@pytest.mark.parametrize(
    ("save_number", "after_commit"), [(1, False), (1, True), (2, True)]
)
def test_remove_overrides_late_arriving_older_add(
    inventory, deliver, save_number, after_commit
):
    job = logs.LiveSnapshotStream()
    deliver(job, commit("t", 2, remove("a"), add("b", 20)))
    with pytest.raises(StreamingQueryException), crash_at_save(
        save_number, after_commit
    ):
        deliver(job, commit("t", 0, add("a", 1), add("b", 2), add("c", 300)))
    deliver(job, commit("t", 2, add("b", 20)) + commit("t", 1, add("c", 400)))
    assert collect_sorted_rows(inventory.table(logs.LIVE_SNAPSHOT).read()) == [
        ("t", 2, 2, 420)
    ]


@pytest.mark.parametrize(
    ("save_number", "after_commit"), [(1, False), (2, True), (5, True)]
)
def test_late_commit_merges_sessions_and_is_counted_once(
    inventory, deliver, save_number, after_commit
):
    job = logs.WriteActivityStream()
    first_commit = commit("t", 0, *(add(f"f{i}", 1) for i in range(8)))
    deliver(job, first_commit + commit("t", 2, add("z", 1), at=minutes_after_start(60)))
    assert inventory.table(logs.WRITE_SESSIONS).read().count() == 2
    assert inventory.table(logs.SMALL_FILE_ALERTS).read().count() == 0

    with pytest.raises(StreamingQueryException), crash_at_save(
        save_number, after_commit
    ):
        deliver(
            job, first_commit + commit("t", 1, add("y", 1), at=minutes_after_start(30))
        )
    deliver(job)
    assert collect_sorted_rows(
        inventory.table(logs.WRITE_SESSIONS).read(), "commits", "files_added"
    ) == [(3, 10)]
    assert collect_sorted_rows(
        inventory.table(logs.DAILY_WRITES).read(), "commits", "bytes_added"
    ) == [(3, 10)]
    assert (
        collect_sorted_rows(
            inventory.table(logs.SMALL_FILE_ALERTS).read(), "commits", "tiny_files"
        )
        == [(3, 10)] * 4
    )


def test_stream_fails_if_aggregate_table_was_dropped(inventory, deliver):
    deliver(logs.LiveSnapshotStream(), commit("t", 0, add("a", 1)))
    inventory.table(logs.LIVE_SNAPSHOT).drop()
    with pytest.raises(StreamingQueryException, match="lacks earlier batches"):
        deliver(logs.LiveSnapshotStream(), commit("t", 1, add("b", 1)))


def test_newly_added_report_is_backfilled_for_all_tables(inventory, deliver):
    deliver(
        logs.WriteActivityStream([logs.DAILY_WRITES]), commit("early", 0, add("a", 1))
    )
    deliver(
        logs.WriteActivityStream([logs.WRITE_SESSIONS]), commit("late", 0, add("a", 1))
    )
    assert collect_sorted_rows(
        inventory.table(logs.WRITE_SESSIONS).read(), "table_root"
    ) == [("early",), ("late",)]


def files_by_table(inventory, *table_names):
    return {
        name: set(inventory.table(name).read().inputFiles()) for name in table_names
    }


def test_small_batch_rewrites_only_affected_time_partition_and_ignores_duplicates(
    inventory, deliver
):
    job = logs.WriteActivityStream()
    small_file_adds = [add(f"f{i}", 1) for i in range(10)]
    quarterly_commits = [
        commit("t", quarter, *small_file_adds, at=START + timedelta(days=96 * quarter))
        for quarter in range(5)
    ]
    deliver(job, [line for lines in quarterly_commits for line in lines])
    table_names = (*logs.ACTIVITY_REPORTS, logs.COMMIT_TOTALS, logs.COUNTED_ACTIONS)
    files_before = files_by_table(inventory, *table_names)

    deliver(
        job,
        quarterly_commits[0]
        + commit("t", 5, add("new", 100), at=quarterly_commits[4][0]["committed_at"]),
    )
    for name, files_after in files_by_table(inventory, *table_names).items():
        assert (
            len(files_before[name]) == 5 and len(files_before[name] - files_after) <= 1
        ), name
    assert collect_sorted_rows(
        inventory.table(logs.DAILY_WRITES).read(), "commits", "bytes_added"
    ) == [(1, 10)] * 4 + [(2, 110)]


def test_session_is_merged_across_partition_boundary(inventory, deliver):
    job = logs.WriteActivityStream([logs.WRITE_SESSIONS])
    boundary = datetime.fromtimestamp(20_480 * 86_400, UTC)
    for version, offset in enumerate((-20, 10, -45, -1)):
        deliver(
            job,
            commit("t", version, add("f", 1), at=boundary + timedelta(minutes=offset)),
        )
    assert collect_sorted_rows(
        inventory.table(logs.WRITE_SESSIONS).read(), "commits"
    ) == [(4,)]


def test_batch_prunes_unrelated_state_table_partitions(inventory, deliver):
    job = logs.LiveSnapshotStream()
    original_read_near = SavedTable.read_near
    files_read = []

    def read_near_spy(*args):
        files_read.extend((df := original_read_near(*args)).inputFiles())
        return df

    deliver(job, [line for i in range(200) for line in commit(f"t{i}", 0, add("a", 1))])
    with patch.object(SavedTable, "read_near", read_near_spy):
        deliver(job, commit("t7", 1, remove("a")))
    assert len(files_read) == 1
    assert (
        inventory.table(logs.LIVE_SNAPSHOT).read().groupBy().sum("num_files").first()[0]
        == 199
    )


def test_replay_processes_each_row_once_without_partitioned_write(
    spark, tmp_path, inventory
):
    lake = write_lake(
        spark,
        tmp_path / "lake",
        storage_entries=[make_storage_entry("t", f"{n}.parquet", n) for n in range(30)],
    )
    job, batches = profiles.FootprintStream(), []
    with (
        patch.object(
            job,
            "apply",
            lambda _, summary, step: batches.append(
                collect_sorted_rows(summary, "total_size_bytes")
            ),
        ),
        patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError),
    ):
        replay(job, lake, inventory)
    assert batches == [
        [(size,) for size in range(batch_index, 30, 3)] for batch_index in range(3)
    ]


def test_large_batch_is_summarized_in_bounded_tasks(small_task_spark):
    entries = [make_storage_entry("t", f"k={i % 2}/{i}", 1) for i in range(1000)]
    batch_df = create_local_df(
        small_task_spark, entries + entries[:100], RAW_TABLES["storage_entries"]
    )
    rows_per_task_df = (
        profiles.FootprintStream()
        .summarize(batch_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [count for (count,) in collect_sorted_rows(rows_per_task_df, "count")]
    assert sum(counts) == 1002 and max(counts) < 150


def test_batch_is_deduplicated_against_large_history_in_bounded_tasks(small_task_spark):
    # Disable broadcast joins to simulate a history that is too large to broadcast.
    small_task_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_table = Inventory.scratch(small_task_spark).table("counted")
    partitioning = partition_by_group("table_path")
    df = small_task_spark.range(1500).select(
        "id", F.lit("t").alias("table_path"), row_digest("id")
    )
    history_table.replace(df.filter("id < 500"), partitioning=partitioning)
    unseen_rows = (
        filter_unseen_rows(df, history_table, partitioning)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in unseen_rows) == list(range(500, 1500))
    assert max(Counter(row.task for row in unseen_rows).values()) < 100
