"""Tests for the catalog, database and table profiles, using a lake small enough to verify by hand."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from lakesounder.functions.units import MB
from lakesounder.inventory import saves
from lakesounder.plans.catalog_profile import profile_catalog
from lakesounder.plans.database_profile import profile_database
from lakesounder.plans.lake_refresh import refresh_lake
from lakesounder.plans.table_profile import (
    REPORTS,
    TableProfile,
    UnknownTableError,
    profile_tables,
)
from tests.comparing import collect_sorted_rows
from tests.crashes import SimulatedCrash, crash_at_save
from tests.lakes import (
    make_table_detail,
    make_storage_entry,
    make_weekly_runs,
    write_lake,
)

FILE_SIZES_MB = {
    "sales": {
        "y=2023/m=1/a.parquet": 1024,
        "y=2023/m=2/b.parquet": 256,
        "y=2024/m=1/c.parquet": 256,
        "y=2024/m=1/old.parquet": 512,
        "_delta_log/0.json": 1,
        "_delta_log/1.json": 1,
    },
    "dim": {"a.parquet": 64, "_SUCCESS": 0, "_delta_log/0.json": 1},
    "raw": {"fmt=parquet/a.parquet": 8, "fmt=csv/b.parquet": 2, "_delta_log/0.json": 1},
    "empty": {"_delta_log/0.json": 1},
}
EXPECTED_SUMMARY = [
    ("hive_metastore", "legacy", 0, 1, 1, 5 * MB, 0, 0),
    ("main", "db", 0, 7, 5, 1610 * MB, 13, 2127 * MB),
    ("main", "vacant", 0, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    def make_delta_detail(name, num_files, size_mb, partition_columns, run=2, **kwargs):
        stats = {
            "num_files": num_files,
            "size_bytes": size_mb * MB,
            "partition_columns": partition_columns,
        }
        return make_table_detail(
            name, run, format="delta", location=f"file:/lake/{name}", **stats, **kwargs
        )

    details = [
        make_delta_detail(
            "dropped", 1, 5, [], run=1, catalog="hive_metastore", database="legacy"
        ),
        make_delta_detail("sales", 3, 1536, ["y", "m"]),
        make_delta_detail("dim", 1, 64, []),
        make_delta_detail("raw", 2, 10, ["fmt"]),
        make_delta_detail("empty", 0, 0, []),
        make_delta_detail("unlisted", 0, 0, None),
        make_table_detail("view", 2, error="not a table: view"),
    ]
    listings = [
        *details,
        make_table_detail("skipped", 2),
        make_table_detail("temporary", 2, database=""),
    ]
    return write_lake(
        spark,
        tmp_path_factory.mktemp("by-hand"),
        profile_runs=make_weekly_runs(2),
        database_listings=[*details, make_table_detail("", 2, database="vacant")],
        table_listings=[
            {**row, "is_temporary": not row["database_name"]} for row in listings
        ],
        table_details=details,
        storage_entries=[
            make_storage_entry(f"file:/lake/{name}", path, size * MB, run=2)
            for name, sizes in FILE_SIZES_MB.items()
            for path, size in sizes.items()
        ],
    )


def test_catalog_profile_adds_catalogs_incrementally(spark, lake, inventory):
    assert (
        collect_sorted_rows(
            profile_catalog(lake, inventory, "no such catalog").tables_per_database
        )
        == []
    )
    assert collect_sorted_rows(
        profile_catalog(lake, inventory).tables_per_database
    ) == [("hive_metastore", "legacy", 1, 1)]

    with pytest.raises(SimulatedCrash), crash_at_save(2):
        profile_catalog(lake, inventory, "main")
    ranking_df = profile_catalog(lake, inventory.reopened(), "main").tables_per_database
    assert collect_sorted_rows(ranking_df) == [
        ("hive_metastore", "legacy", 1, 2),
        ("main", "db", 7, 1),
    ]
    assert collect_sorted_rows(inventory.table(saves.DATABASES).read()) == [
        row[:3] for row in EXPECTED_SUMMARY
    ]
    assert (
        spark.table("run_databases").count(),
        spark.table("run_tables").count(),
    ) == (2, 7)


def test_database_profile_reports_missing_and_failed_table_details(
    spark, lake, inventory
):
    profile_database(lake, inventory, "legacy")
    profile = profile_database(lake, inventory, "db", top=4)
    assert profile.detail_count == spark.table("run_table_stats").count() == 5
    assert collect_sorted_rows(profile.undescribed, "table_name", "status") == [
        ("skipped", "missing"),
        ("view", "failed"),
    ]
    assert collect_sorted_rows(
        profile.top_tables, "sort_position", "table_name", "size_gb"
    ) == [
        (1, "sales", 1.5),
        (2, "dim", 0.063),
        (3, "raw", 0.01),
        (4, "dropped", 0.005),
    ]


def test_table_profile_writes_all_reports(spark, lake, inventory):
    with pytest.raises(SimulatedCrash), crash_at_save(3):
        profile_tables(lake, inventory)
    profile = profile_tables(lake, inventory.reopened())

    assert collect_sorted_rows(
        profile.summary.drop("run_id", "catalog_name", "database_name")
    ) == [
        ("dim", 1, 0.063, 64.0, 0, 3, 0.063, 1, 0.0),
        ("empty", 0, 0.0, None, 0, 1, 0.001, 0, None),
        ("raw", 2, 0.01, 5.0, 1, 3, 0.011, 1, 2.0),
        ("sales", 3, 1.5, 512.0, 1, 6, 2.002, 2, 1280.0),
    ]
    reports = {
        name: spark.table(f"{inventory.database}.report_{name}") for name in REPORTS
    }
    assert collect_sorted_rows(
        reports["partition_skew"].drop("table_path", "run_id")
    ) == [
        ("_SUCCESS", 0.0, 1, 0.0, 1),
        ("fmt=csv", 2.0, 1, 2.0, 1),
        ("y=2023", 1280.0, 2, 640.0, 1),
        ("y=2024", 768.0, 2, 384.0, 2),
    ]
    assert [row[2:] for row in collect_sorted_rows(reports["partition_count"])] == [
        (1, 0),
        (0, 0),
        (1, 2),
        (2, 2),
    ]
    assert collect_sorted_rows(reports["vacuum_opportunities"])[-1][-4:] == (
        1.5,
        3,
        2.002,
        6,
    )
    assert collect_sorted_rows(reports["files_by_size"], "sort_position", "size_bytes")[
        :2
    ] == [(1, 1024 * MB), (2, 512 * MB)]
    assert (
        inventory.table(saves.FILE_STATS).read().count()
        == spark.table("file_stats").count()
        == 13
    )
    assert reports["table_details"].count() == spark.table("table_stats").count() == 6


def test_table_profile_recomputes_only_new_or_changed_runs(spark, tmp_path, inventory):
    def run_profile(name, size_by_run):
        details = [make_table_detail("t", run, location="t") for run in size_by_run]
        entries = [
            make_storage_entry("t", "k=1/f", size, run)
            for run, size in size_by_run.items()
        ]
        profile_tables(
            write_lake(
                spark, tmp_path / name, table_details=details, storage_entries=entries
            ),
            inventory,
        )
        report_df = inventory.table("report_files_by_size").read()
        assert collect_sorted_rows(report_df, "run_id", "size_bytes") == sorted(
            size_by_run.items()
        )
        return set(report_df.inputFiles())

    initial_files = run_profile("first", {1: 10, 2: 20})
    assert run_profile("same", {1: 10, 2: 20}) == initial_files
    (unchanged_file,) = run_profile("changed", {1: 10, 2: 21, 3: 30}) & initial_files
    assert "/part=1/" in unchanged_file


def test_table_profile_by_name(lake):
    assert collect_sorted_rows(
        profile_tables(lake, names=[("main", "db", "dim")]).summary, "table_name"
    ) == [("dim",)]

    unlisted_profile = profile_tables(lake, names=[("main", "db", "unlisted")])
    assert [getattr(unlisted_profile, report).count() for report in REPORTS] == [
        1,
        0,
        0,
        0,
        0,
    ]

    with pytest.raises(UnknownTableError, match="main.db.Dim"):
        profile_tables(lake, names=[("main", "db", "dim"), ("main", "db", "Dim")])


@pytest.mark.parametrize(("save_number", "after_commit"), [(2, False), (7, True)])
def test_refresh_resumes_after_a_crash(
    spark, lake, inventory, save_number, after_commit
):
    with pytest.raises(SimulatedCrash), crash_at_save(save_number, after_commit):
        refresh_lake(lake, inventory, "monday")
    expected_counts = {
        "run_databases": 2,
        "run_tables": 7,
        "run_table_stats": 5,
        "run_undescribed": 2,
        "file_stats": 13,
    }
    for view in expected_counts:
        spark.catalog.dropTempView(view)

    profile = refresh_lake(lake, inventory.reopened(), "monday")
    assert collect_sorted_rows(saves.summarize_databases(inventory)) == EXPECTED_SUMMARY
    assert {
        view: spark.table(view).count() for view in expected_counts
    } == expected_counts
    assert [
        spark.table(f"{inventory.database}.report_{name}").count() for name in REPORTS
    ] == [6, 13, 4, 4, 4]
    assert (
        profile.catalogs.tables_per_database.count(),
        profile.databases.top_tables.count(),
    ) == (2, 6)


def test_refresh_skips_completed_saves_until_id_changes(lake, inventory):
    recent_lake = replace(lake, since_run=2)
    assert not refresh_lake(recent_lake, inventory, "monday", max_saves=1)
    with patch.object(saves, "save_databases", side_effect=AssertionError):
        assert refresh_lake(recent_lake, inventory.reopened(), "monday", max_saves=3)
    assert (
        collect_sorted_rows(saves.summarize_databases(inventory))
        == EXPECTED_SUMMARY[1:]
    )

    assert refresh_lake(lake, inventory, "tuesday")
    assert collect_sorted_rows(saves.summarize_databases(inventory)) == EXPECTED_SUMMARY


def test_resumed_refresh_materializes_listing_once(lake, inventory):
    with patch.object(TableProfile, "pin", wraps=TableProfile.pin) as pin_spy:
        assert not refresh_lake(lake, inventory, "monday", max_saves=3)
        assert refresh_lake(lake, inventory.reopened(), "monday", max_saves=1)
    assert pin_spy.call_count == 1
    assert collect_sorted_rows(saves.summarize_databases(inventory)) == EXPECTED_SUMMARY
    assert [inventory.table(f"report_{name}").read().count() for name in REPORTS] == [
        6,
        13,
        4,
        4,
        4,
    ]
