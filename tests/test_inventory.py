import time
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakesounder.inventory import Inventory, Step, archive, mirror, periods, saves
from lakesounder.inventory.partitioning import PARTITION_BYTES_SETTING
from lakesounder.inventory.store import ConcurrentSaveError
from lakesounder.operators import commits, files, merging, sketches, tables, walks
from lakesounder.queries import inventory as inventory_queries
from lakesounder.queries import logs as log_queries
from lakesounder.queries.definitions import sql_definition
from lakesounder.scaling.frames import create_local_df
from lakesounder.sources.schemas import RAW_TABLES, RUN_TABLE_KEY
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.crashes import SimulatedCrash, crash_at_save
from tests.lakes import make_table_detail, make_storage_entry, make_df
from tests.promises import check_files_ever_seen

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, KEY_VALUE_SCHEMA)


def test_first_save_creates_default_database(spark, tmp_path, pairs):
    Inventory(spark, str(tmp_path / "it's a folder")).table("t").replace(
        pairs((1, "a"))
    )
    assert collect_sorted_rows(spark.table("dataops.t")) == [(1, "a")]
    assert spark.catalog.currentDatabase() == "default"


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, inventory, pairs):
    table = inventory.table("t")
    saves.upsert_into(table, pairs((1, "kept"), (2, "old")), ["key"])
    before_df = table.read()
    assert spark.table(table.sql_name).count() == 2

    saves.upsert_into(
        table, pairs((2, None), (3, "new")).select("value", "key"), ["key"]
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.sql_name))
        == [(1, "kept"), (2, None), (3, "new")]
    )
    assert collect_sorted_rows(before_df) == [(1, "kept"), (2, "old")]


@settings(max_examples=8, deadline=None, database=None)
@given(*[st.dictionaries(st.integers(0, 6), st.sampled_from([None, "a", "b"]))] * 2)
def test_upsert_matches_dict_update_and_is_idempotent(spark, target, source):
    source_df = make_df(spark, source.items(), KEY_VALUE_SCHEMA)
    upserted_df = merging.upsert(
        make_df(spark, target.items(), KEY_VALUE_SCHEMA), source_df, ["key"]
    )
    assert (
        collect_sorted_rows(upserted_df)
        == collect_sorted_rows(merging.upsert(upserted_df, source_df, ["key"]))
        == sorted((target | source).items())
    )


def test_invalid_keys_are_quarantined_once_and_not_upserted(inventory, pairs):
    table = inventory.table("t")
    quarantine = inventory.table("rejects")
    table.replace(pairs((1, "safe")))
    for _ in range(2):
        saves.validate_and_upsert(
            table,
            quarantine,
            pairs((1, "x"), (1, "y"), (None, "z"), (2, "ok"), (2, "ok")),
            ["key"],
        )
        assert collect_sorted_rows(table.read()) == [(1, "safe"), (2, "ok")]
        rejected_rows = [
            (None, "z", "null_key"),
            (1, "x", "conflicting_key"),
            (1, "y", "conflicting_key"),
        ]
        assert collect_sorted_rows(quarantine.read()) == rejected_rows


def test_create_if_absent_is_noop_for_existing_table(inventory, pairs):
    assert inventory.table("t").create_if_absent(pairs((1, "first")))
    assert not inventory.reopened().table("t").create_if_absent(pairs((2, "second")))
    assert collect_sorted_rows(inventory.table("t").read()) == [(1, "first")]


def test_replace_allows_schema_change_but_upsert_rejects_it(spark, inventory, pairs):
    table = inventory.table("t")
    table.replace(pairs((1, "a")))
    extra_column_df = pairs((2, "b")).withColumn("extra", F.lit(True))
    with pytest.raises(AnalysisException):
        saves.upsert_into(table, extra_column_df, ["key"])
    table.replace(extra_column_df)
    assert collect_sorted_rows(spark.table(table.sql_name)) == [(2, "b", True)]


def test_uncommitted_write_is_not_visible(spark, inventory, pairs):
    table = inventory.table("t")
    table.replace(pairs((1, "intact")))
    failing_df = spark.range(9).selectExpr(
        "int(id) AS key", "if(id < 8, 'x', raise_error('disk full')) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        saves.upsert_into(table, failing_df, ["key"])
    with pytest.raises(SimulatedCrash), crash_at_save(1):
        saves.upsert_into(table, pairs((1, "written but not committed")), ["key"])
    assert (
        collect_sorted_rows(inventory.reopened().table("t").read())
        == collect_sorted_rows(spark.table(table.sql_name))
        == [(1, "intact")]
    )


def test_step_is_applied_exactly_once_despite_crash_before_catalog_update(
    spark, inventory
):
    def increment(table, step_number):
        increment_df = make_df(spark, [("k", 1)], "key string, amount bigint")
        table.merge(
            increment_df,
            lambda target_df, source_df: merging.add_up(target_df, source_df, ["key"]),
            Step("adder", step_number),
        )

    increment(inventory.table("t"), 0)
    with pytest.raises(SimulatedCrash), crash_at_save(1, after_commit=True):
        increment(inventory.table("t"), 1)
    reopened_table = inventory.reopened().table("t")
    increment(reopened_table, 1)
    assert collect_sorted_rows(spark.table(reopened_table.sql_name)) == [("k", 2)]


def test_register_restores_table_missing_from_catalog(spark, inventory, pairs):
    table = inventory.table("t")
    for key in range(3):
        table.replace(pairs((key, "x")))
    spark.sql(f"DROP TABLE {table.sql_name}")
    inventory.reopened().table("t").register()
    assert collect_sorted_rows(spark.table(table.sql_name)) == [(2, "x")]


def test_drop_persists_after_reopen_and_preserves_other_tables(spark, inventory, pairs):
    inventory.table("absent").drop()
    for name in ("t", "other"):
        inventory.table(name).replace(pairs((1, name)))
    inventory.table("t").drop()

    reopened_inventory = inventory.reopened()
    assert not spark.catalog.tableExists(reopened_inventory.table("t").sql_name)
    with pytest.raises(LookupError):
        reopened_inventory.table("t").read()
    saves.upsert_into(
        reopened_inventory.table("t"),
        make_df(spark, [(2, 0.5)], "key int, share double"),
        ["key"],
    )
    assert collect_sorted_rows(spark.table(reopened_inventory.table("t").sql_name)) == [
        (2, 0.5)
    ]
    assert collect_sorted_rows(reopened_inventory.table("other").read()) == [
        (1, "other")
    ]


def test_merge_detects_concurrent_write(inventory, pairs):
    def merge_with_concurrent_write(target_df, source_df):
        inventory.reopened().table("t").replace(pairs((2, "rival")))
        return source_df

    with pytest.raises(ConcurrentSaveError):
        inventory.table("t").merge(pairs((1, "slow")), merge_with_concurrent_write)
    assert collect_sorted_rows(inventory.table("t").read()) == [(2, "rival")]


def test_table_not_owned_by_inventory_cannot_be_replaced_or_dropped(
    spark, inventory, pairs
):
    table = inventory.table("t")
    spark.sql(f"CREATE DATABASE {inventory.database}")
    pairs((1, "theirs")).write.saveAsTable(table.sql_name)
    for operation in (lambda: table.replace(pairs()), table.drop):
        with pytest.raises(ValueError, match="does not belong"):
            operation()
    assert collect_sorted_rows(spark.table(table.sql_name)) == [(1, "theirs")]


def test_failed_rebuild_preserves_existing_table(spark, inventory, pairs):
    inventory.table("t").replace(pairs((1, "intact")), Step("writer", 5))
    with pytest.raises(Exception, match="disk full"):
        saves.rebuild(
            inventory,
            "t",
            spark.range(1).selectExpr("string(raise_error('disk full')) AS value"),
        )
    assert collect_sorted_rows(spark.table(inventory.table("t").sql_name)) == [
        (1, "intact")
    ]
    saves.rebuild(inventory, "t", pairs((2, "new")))
    assert (
        collect_sorted_rows(inventory.table("t").read()) == [(2, "new")]
        and inventory.table("t").last_step("writer") is None
    )


def test_old_versions_are_deleted_only_by_their_writer_after_retention_period(
    inventory, pairs
):
    table_dir = Path(inventory.folder.removeprefix("file:")) / "t"
    inventory.table("t").replace(pairs())
    (previous_writer_dir,) = table_dir.glob("data-*")
    table = inventory.reopened().table("t")
    table.replace(pairs((1, "still read")))
    snapshot_df = table.read()
    for _ in range(7):
        table.replace(pairs())
    assert (
        collect_sorted_rows(snapshot_df) == [(1, "still read")]
        and inventory.reopened().expired_folders() == []
    )

    with patch(
        "time.time", return_value=time.time() + inventory.retention.total_seconds() + 1
    ):
        assert len(inventory.reopened().expired_folders()) == 8
        table.replace(pairs())
        assert inventory.reopened().expired_folders() == [
            f"{inventory.folder}/t/{previous_writer_dir.name}"
        ]
    assert len(list(table_dir.glob("data-*"))) == 3 and previous_writer_dir.exists()


def make_file_stats(spark, run, **file_counts):
    rows = [
        make_storage_entry(f"s3://{name}", f"k={i}/f", run, run)
        for name, count in file_counts.items()
        for i in range(count)
    ]
    return files.file_stats(
        walks.listed_files(create_local_df(spark, rows, RAW_TABLES["storage_entries"]))
    )


def test_saving_small_table_rewrites_only_affected_partitions(
    spark, tmp_path, database_name
):
    inventory = Inventory(spark, str(tmp_path / "it's a {folder} 100%"), database_name)
    table = inventory.table(saves.FILE_STATS)
    saves.save_file_stats(
        inventory, make_file_stats(spark, 1, **{f"t{i}": 20 for i in range(50)})
    )
    files_before = set(table.read().inputFiles())
    with pytest.raises(SimulatedCrash), crash_at_save(1):
        saves.save_file_stats(inventory, make_file_stats(spark, 9, t7=21))
    saves.save_file_stats(inventory, make_file_stats(spark, 2, t7=21))

    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) == len(files_after) == 16
        and len(files_before - files_after) <= 4
    )
    for df in table.read(), spark.table(table.sql_name):
        assert collect_sorted_rows(df.groupBy("run_id").count()) == [(1, 980), (2, 21)]
    assert spark.table(table.sql_name).dtypes == table.read().dtypes


def test_table_is_repartitioned_when_partitions_exceed_target_size(
    spark, tmp_path, database_name
):
    session = spark.newSession()
    inventory = Inventory(session, str(tmp_path), database_name)
    saves.save_file_stats(
        inventory, make_file_stats(session, 1, **{f"t{i}": 5 for i in range(20)})
    )
    session.conf.set(PARTITION_BYTES_SETTING, "1000")
    saves.save_file_stats(inventory, make_file_stats(session, 2, t0=6))
    saved_df = inventory.table(saves.FILE_STATS).read()
    assert len(saved_df.inputFiles()) > 16 and saved_df.count() == 101


def save_stats(inventory, lake, runs):
    saves.save_table_stats(inventory, tables.table_stats(lake.details.filter(runs)))


def save_files(inventory, lake, runs):
    saves.save_file_stats(
        inventory, files.file_stats(walks.listed_files(lake.entries.filter(runs)))
    )


def sync_mirror(inventory, lake, runs):
    mirror.sync_files(inventory, lake.entries.filter(runs), lake.failures)


def save_periods(inventory, lake, runs):
    periods.save_stats_history(inventory, lake.details.filter(runs))


def upsert_by_id(inventory, lake, runs):
    valid_details_df = lake.details.filter(runs & F.col("error").isNull())
    source_df = valid_details_df.select(
        "id", *RUN_TABLE_KEY, "location", "num_files", "size_bytes"
    )
    saves.validate_and_upsert(
        inventory.table("by_id"), inventory.table("rejects"), source_df, ["id"]
    )


INCREMENTAL_SAVES = {
    inventory_queries.upsert: ("by_id", upsert_by_id),
    inventory_queries.save_table_stats: (saves.TABLE_STATS, save_stats),
    inventory_queries.save_file_stats: (saves.FILE_STATS, save_files),
    inventory_queries.sync_file_inventory: (mirror.FILE_MIRROR, sync_mirror),
    inventory_queries.table_stats_history: (periods.STATS_HISTORY, save_periods),
}


def assert_table_matches_query(inventory, table_name, query, lake):
    expected = run_sql(lake.folder, sql_definition(query))
    assert_tables_equal(
        inventory.table(table_name).read().select(*expected.column_names).toArrow(),
        expected,
    )


@pytest.mark.parametrize("query", INCREMENTAL_SAVES)
def test_incremental_saves_with_last_run_replayed_match_batch_query(
    inventory, odd_lake, query
):
    table_name, save = INCREMENTAL_SAVES[query]
    run_ids = [run_id for (run_id,) in collect_sorted_rows(odd_lake.runs, "run_id")]
    for run_id in [*run_ids, run_ids[-1]]:
        save(inventory, odd_lake, F.col("run_id") == run_id)
    assert_table_matches_query(inventory, table_name, query, odd_lake)


@pytest.mark.parametrize(
    "query",
    [query for query in INCREMENTAL_SAVES if query is not inventory_queries.upsert],
)
def test_incremental_saves_with_late_arriving_data_match_batch_query(
    inventory, odd_lake, query
):
    table_name, save = INCREMENTAL_SAVES[query]
    is_late = F.col("run_id").isin(3, 6) | (F.hash("run_id", "size_bytes") % 3 == 0)
    save(inventory, odd_lake, ~is_late)
    save(inventory, odd_lake, is_late)
    assert_table_matches_query(inventory, table_name, query, odd_lake)


def test_late_arriving_table_detail_splits_validity_period(spark, inventory):
    for run, size in (1, 1), (3, 1), (2, 2):
        details_df = create_local_df(
            spark,
            [make_table_detail("t", run, size_bytes=size)],
            RAW_TABLES["table_details"],
        )
        periods.save_stats_history(inventory, details_df)
    history_df = inventory.table(periods.STATS_HISTORY).read()
    assert collect_sorted_rows(
        history_df, "from_run_id", "to_run_id", "size_bytes"
    ) == [(1, 2, 1), (2, 3, 2), (3, None, 1)]


def test_late_arriving_entry_or_listing_failure_reverts_deletion(spark, inventory):
    def sync(entries, failures=()):
        entries_df = create_local_df(spark, entries, RAW_TABLES["storage_entries"])
        mirror.sync_files(
            inventory,
            entries_df,
            create_local_df(spark, failures, RAW_TABLES["listing_failures"]),
        )
        return collect_sorted_rows(
            inventory.table(mirror.FILE_MIRROR).read(),
            "path",
            "first_run_id",
            "last_run_id",
        )

    assert (
        sync(
            [
                make_storage_entry("t", "a"),
                make_storage_entry("t", "k/b"),
                make_storage_entry("t", "folder/", run=2),
            ]
        )
        == []
    )
    assert sync(
        [make_storage_entry("t", "a", run=2)], [make_storage_entry("t", "k/", run=2)]
    ) == [("t/a", 1, 2), ("t/k/b", 1, 1)]
    assert sync([make_storage_entry("t", "folder/", run=3)]) == []


def test_overlapping_log_loads_are_deduplicated_and_reproduce_snapshot_history(
    inventory, odd_lake
):
    log_lines_df = odd_lake.log_lines
    archive.load_log_actions(inventory, log_lines_df.filter(F.length("line") < 200))
    archive.load_log_actions(inventory, log_lines_df.filter(F.length("line") > 50))
    assert (
        archive.read_saved_actions(inventory).count() == log_lines_df.distinct().count()
    )
    assert ("null",) in collect_sorted_rows(
        inventory.table(archive.LOG_QUARANTINE).read(), "line"
    )

    history_df = commits.snapshot_history(archive.read_saved_actions(inventory))
    assert_tables_equal(
        history_df.toArrow(),
        run_sql(odd_lake.folder, sql_definition(log_queries.snapshot_history)),
    )


def test_late_arriving_entries_are_merged_into_saved_sketches(inventory, odd_lake):
    files_df = walks.listed_files(odd_lake.entries)
    archive.save_scan_sketches(inventory, files_df.filter(F.col("size_bytes") < 5000))
    archive.save_scan_sketches(inventory, files_df.filter(F.col("size_bytes") > 1))
    estimates_df = sketches.estimate_distinct_files(
        inventory.table(archive.SCAN_SKETCHES).read()
    )
    check_files_ever_seen(estimates_df.toArrow().to_pylist(), odd_lake.folder)
