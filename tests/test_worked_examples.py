"""Test reports against small synthetic lakes, using hand-computed results that cover boundary conditions."""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
import pytest

from lakesounder.functions.units import MB
from lakesounder.queries import all_queries
from tests.comparing import assert_tables_equal
from tests.lakes import (
    START,
    add,
    commit,
    make_table_detail,
    make_storage_entry,
    to_epoch_millis,
    operation,
    remove,
    make_weekly_runs,
    write_lake,
)

DB = ("main", "db")
NULL = "__HIVE_DEFAULT_PARTITION__"


class Example(NamedTuple):
    report: str
    tables: dict[str, list[dict]]
    expected: list[tuple]


EXAMPLES: dict[str, Example] = {}


def example(title: str, *, gives: list[tuple], **tables: list[dict]) -> None:
    """Register a test case for the report named by the first word of the title.

    Input rows are duplicated in every table except ``profile_runs``, which defaults to three weekly runs.
    """
    runs = tables.pop("profile_runs", make_weekly_runs(3))
    tables_with_duplicates = {name: rows * 2 for name, rows in tables.items()}
    EXAMPLES[title] = Example(
        title.split()[0], {**tables_with_duplicates, "profile_runs": runs}, gives
    )


def days_ago(days: float, offset_millis: int = 0):
    return START - timedelta(days=days) + timedelta(milliseconds=offset_millis)


def make_listing_entries(
    location: str, sizes_by_path: dict[str, int], run: int = 1
) -> list[dict]:
    return [
        make_storage_entry(location, path, size, run)
        for path, size in sizes_by_path.items()
    ]


def make_error_entry(location: str, directory: str, error: str | None = None) -> dict:
    return {**make_storage_entry(location, directory), "error": error}


def counted(path: str, size: int, num_records: int, **fields: object) -> dict:
    return add(path, size, stats=json.dumps({"numRecords": num_records}), **fields)


def make_metadata_action(
    columns: list[tuple],
    partition_columns: list[str],
    properties: dict[str, str],
    **json_options: object,
) -> dict:
    schema = {
        "fields": [
            dict(zip(("name", "type", "nullable"), column)) for column in columns
        ]
    }
    metadata = {
        "schemaString": json.dumps(schema, **json_options),
        "partitionColumns": partition_columns,
        "configuration": properties,
    }
    return {"metaData": metadata}


example(
    "describe_database hides the figures of a failure and counts per database",
    table_listings=[
        make_table_detail("a"),
        make_table_detail("b"),
        make_table_detail("c"),
        make_table_detail("a", database="DB"),
        make_table_detail("temp", database=""),
    ],
    table_details=[
        make_table_detail("a", format="csv", location="l", size_bytes=5),
        make_table_detail("b", format="delta", location="m", num_files=1, error=""),
        make_table_detail("unlisted"),
    ],
    gives=[
        (1, *DB, "a", "described", None, "csv", "l", None, 5, 1),
        (1, *DB, "b", "failed", "", None, None, None, None, 1),
        (1, *DB, "c", "missing", None, None, None, None, None, 1),
        (1, "main", "DB", "a", "missing", None, None, None, None, None, 0),
    ],
)
example(
    "table_files needs the same spelling and run, and gives sharers all files",
    table_details=[
        make_table_detail("a", location="t"),
        make_table_detail("b", location="t"),
        make_table_detail("c", location="t/"),
        make_table_detail("d"),
    ],
    storage_entries=[
        make_storage_entry("t", "_SUCCESS", modified=to_epoch_millis(START)),
        *make_listing_entries("t", {"k/": 0, "odd/": 3}),
        make_storage_entry("t", "x", run=2),
    ],
    gives=[
        (1, *DB, table, "t", f"t/{name}", name, size, modified_at)
        for table in "ab"
        for name, size, modified_at in (("_SUCCESS", 0, START), ("odd/", 3, None))
    ],
)
example(
    "storage_rollup sums only tables that have both figures, and rounds half up",
    table_details=[
        make_table_detail(
            "a",
            format="delta",
            partition_columns=["k"],
            num_files=200,
            size_bytes=29 * MB,
        ),
        make_table_detail("b", partition_columns=[], size_bytes=MB),
        make_table_detail("c", database="other", num_files=0, size_bytes=0),
        make_table_detail("failed", num_files=1, size_bytes=1, error="denied"),
    ],
    gives=[
        (1, "database", *DB, 2, 1, 1, 1, 200, 29 * MB, 0.15),
        (1, "database", "main", "other", 1, 0, 0, 0, 0, 0, None),
        (1, "catalog", "main", "*", 3, 1, 1, 1, 200, 29 * MB, 0.15),
        (1, "lake", "*", "*", 3, 1, 1, 1, 200, 29 * MB, 0.15),
    ],
)
example(
    "storage_concentration takes the last good description, even if that has no size",
    table_details=[
        *(
            make_table_detail("b", size_bytes=2),
            make_table_detail("a", size_bytes=2),
            make_table_detail("a", 2, error="denied"),
        ),
        *(
            make_table_detail("c", size_bytes=1),
            make_table_detail("c", 2, size_bytes=6),
            make_table_detail("d", size_bytes=99),
            make_table_detail("d", 2),
        ),
    ],
    gives=[
        (*DB, "c", 6, 1, 6, 0.6),
        (*DB, "a", 2, 2, 8, 0.8),
        (*DB, "b", 2, 3, 10, 1.0),
    ],
)
example(
    "table_property_usage tells cases apart and ignores broken objects",
    table_details=[
        make_table_detail("a", size_bytes=1, properties='{"x.y": "gold", "e": ""}'),
        make_table_detail("b", database="other", properties='{"x.y":"gold"}'),
        make_table_detail("c", properties='{"x.y": "Gold"}'),
        make_table_detail("cut", size_bytes=9, properties='{"x.y": "gold"'),
    ],
    gives=[
        (1, "main", "x.y", "gold", 2, 2, 1),
        (1, "main", "x.y", "Gold", 1, 1, 0),
        (1, "main", "e", "", 1, 1, 1),
    ],
)
example(
    "overlapping_locations does not take t_2 to lie inside t",
    table_details=[
        *(
            make_table_detail(name, location=location)
            for name, location in zip(
                "abcde", ("s/t", "s/t/", "s/t/u", "s/t/u/k=1/v", "s/t_2")
            )
        ),
        make_table_detail("later", 2, location="s/t/w"),
    ],
    gives=[
        (1, *DB, "a", "s/t", 1, 0, 2, None),
        (1, *DB, "b", "s/t", 1, 0, 2, None),
        (1, *DB, "c", "s/t/u", 0, 2, 1, "s/t"),
        (1, *DB, "d", "s/t/u/k=1/v", 0, 3, 0, "s/t/u"),
    ],
)
example(
    "stale_inventory_rows sees through a rename",
    table_listings=[
        make_table_detail("old"),
        make_table_detail("new", 3),
        make_table_detail("gone"),
        make_table_detail("gone", 2),
        make_table_detail("view"),
    ],
    table_details=[
        *(
            make_table_detail("old", location="t/", size_bytes=1),
            make_table_detail("new", 3, location="t"),
            make_table_detail("nowhere", 3),
        ),
        *(
            make_table_detail("gone", location="u", size_bytes=2),
            make_table_detail("gone", 2, error="denied"),
        ),
    ],
    gives=[
        (*DB, "old", 1, 2, "t/", 1, True),
        (*DB, "gone", 2, 1, "u", 2, False),
        (*DB, "view", 1, 2, None, None, False),
    ],
)
example(
    "table_growth bridges a failed run",
    table_details=[
        *(
            make_table_detail("a", size_bytes=56, num_files=5),
            make_table_detail("a", 3, size_bytes=28, num_files=2),
        ),
        make_table_detail("a", 2, error="denied"),
        *(
            make_table_detail("b", size_bytes=0),
            make_table_detail("b", 2, size_bytes=7, num_files=1),
        ),
    ],
    gives=[
        (3, *DB, "a", 1, 28, -28, -3, -0.5, -2.0),
        (2, *DB, "b", 1, 7, 7, None, None, 1.0),
    ],
)
example(
    "forecast_table_size needs three points and stops at zero",
    table_details=[
        make_table_detail(name, run, size_bytes=size)
        for name, sizes in {
            "flat": (5, 5, 5),
            "bent": (0, 0, 42),
            "falls": (28, 14, 0),
            "new": (None, 1, 2),
        }.items()
        for run, size in enumerate(sizes, 1)
    ],
    gives=[
        (*DB, "flat", 3, 0.0, 5.0, None),
        (*DB, "bent", 3, 3.0, 125.0, 0.75),
        (*DB, "falls", 3, -2.0, 0.0, 1.0),
    ],
)
example(
    "describe_plain_tables counts empty files but no hidden ones",
    table_details=[
        *(
            make_table_detail("a", format="csv", location="t", num_files=99),
            make_table_detail("b", format="json", location="u"),
        ),
        *(
            make_table_detail("c", format="delta", location="t"),
            make_table_detail("d", location="t"),
        ),
        make_table_detail("unwalked", format="csv", location="v"),
    ],
    storage_entries=[
        *(
            make_storage_entry("t", "f", MB, modified=to_epoch_millis(days_ago(1))),
            make_storage_entry("t", "empty"),
        ),
        *(
            make_storage_entry("t", "k/.f", 9, modified=to_epoch_millis(START)),
            make_storage_entry("u", "folder/"),
        ),
    ],
    gives=[
        (1, *DB, "a", "csv", 2, MB, 0.5, days_ago(1)),
        (1, *DB, "b", "json", 0, 0, None, None),
    ],
)
example(
    "small_file_report puts a file whose name ends in a slash beside its siblings",
    storage_entries=[
        *make_listing_entries(
            "t",
            {
                "a/b": 32 * MB - 1,
                "a/c/": 1,
                "big/d": 32 * MB,
                "big/e": 96 * MB + 1,
                "f": 0,
                "_log/g": 1,
            },
            run=2,
        ),
        make_storage_entry("t", "old", 1),
    ],
    gives=[("t", 5, 160 * MB + 1, 3, 32 * MB, 0.6, 4)],
)
example(
    "file_size_histogram starts a class at each power of two",
    storage_entries=make_listing_entries(
        "t", {"a": 0, "b": 4, "c": 7, "d": 8, "e": 2**60 - 1, "_f": 1}
    ),
    gives=[
        ("t", 0, 1, 0, 0.2),
        ("t", 4, 2, 11, 0.6),
        ("t", 8, 1, 8, 0.8),
        ("t", 2**59, 1, 2**60 - 1, 1.0),
    ],
)
example(
    "storage_age_tiers moves a file on at exactly 7, 30 and 180 days",
    storage_entries=[
        *(
            make_storage_entry(
                "t", f"{d} {ms}", 1, modified=to_epoch_millis(days_ago(d, ms))
            )
            for d in (0, 7, 30, 180)
            for ms in (0, 1)
        ),
        *(
            make_storage_entry("t", "_no time", 1),
            make_storage_entry("t", "epoch", 1, modified=0),
        ),
    ],
    gives=[
        ("t", tier, n, n, n / 10)
        for tier, n in {"unknown": 3, "hot": 2, "warm": 2, "cool": 2, "cold": 1}.items()
    ],
)
example(
    "folder_sizes has empty folders and those without an entry of their own",
    storage_entries=make_listing_entries(
        "t/", {"a/b/f": 1, "a/_g": 2, "a/odd/": 4, "hollow/": 0}
    ),
    gives=[
        ("t/", "/", 0, 3, 7, 0),
        ("t/", "/a/", 1, 3, 7, 2),
        ("t/", "/a/b/", 2, 1, 1, 1),
        ("t/", "/hollow/", 1, 0, 0, 0),
    ],
)
example(
    "duplicate_files counts a path once though two tables list it",
    storage_entries=[
        *make_listing_entries(
            "t", {"f": 5, "in/f": 5, "in/only": 3, "empty": 0, "_h": 2}
        ),
        *make_listing_entries("t/in", {"f": 5, "only": 3}),
        *make_listing_entries("u", {"f": 5, "k/f": 6, "empty": 0, "_h": 2}),
    ],
    gives=[("f", 5, 3, "t/f", "u/f", 10)],
)
example(
    "listing_coverage tells partial walks from failed ones",
    storage_entries=[
        *make_listing_entries("whole", {"f": 0, "k/": 0}),
        *make_listing_entries("part", {"odd/": 1}),
    ],
    listing_failures=[
        make_error_entry("part", "a/", "z"),
        make_error_entry("part", "a/", "y"),
        make_error_entry("part", "b/"),
        make_error_entry("none/", ""),
    ],
    gives=[
        ("whole", 1, "complete", 1, 1, 0, None),
        ("part", 1, "partial", 1, 0, 2, "y"),
        ("none/", 1, "failed", 0, 0, 1, None),
    ],
)
example(
    "file_churn compares with the table's own last walk",
    storage_entries=[
        *make_listing_entries("t", {"same": 1, "resized": 1, "touched": 1, "gone": 2}),
        *make_listing_entries(
            "t", {"same": 1, "resized": 2, "_new": 4, "folder/": 0}, run=3
        ),
        *(
            make_storage_entry("t", "touched", 1, run=3, modified=0),
            make_storage_entry("other", "f", run=2),
        ),
    ],
    gives=[("t", 3, 1, 1, 4, 1, 2, 2, 1)],
)
example(
    "storage_chargeback carries old walks on and charges a nested file to the inner table",
    profile_runs=make_weekly_runs(2),
    storage_entries=[
        *make_listing_entries("t", {"f": 1, "in/g": 2, "_log": 1}),
        *make_listing_entries("t/", {"other spelling": 100}),
        *make_listing_entries("t/in", {"g": 4}, run=2),
        *make_listing_entries("u", {"f": 4}),
    ],
    table_details=[
        make_table_detail("a", location="t/", properties='{"owner.team": "red"}'),
        make_table_detail("b", location="t", properties='{"owner.team": "outvoted"}'),
        make_table_detail("c", 2, location="t/in", properties='{"owner.team": "blue"}'),
    ],
    gives=[
        *((1, "red", 1, 3, 4, 0, 0.5), (1, "", 1, 1, 4, 0, 0.5)),
        *(
            (2, "red", 1, 2, 2, 2, 0.2),
            (2, "blue", 1, 1, 4, 0, 0.4),
            (2, "", 1, 1, 4, 4, 0.4),
        ),
    ],
)
example(
    "partition_skew_score has an even median and a tie for the largest",
    storage_entries=[
        *make_listing_entries(
            "t",
            {
                "k=a/f": 1,
                "k=b/f": 3,
                "k=d/f": 6,
                "k=c/f": 2,
                "k=c/m=1/g": 4,
                "=v/f": 99,
                "k=e": 99,
            },
        ),
        *make_listing_entries("void", {"k=1/f": 0}),
    ],
    gives=[
        ("t", 4, "k=c", 6, 4.5, 6 / 4.5, (2 + 5 + 5 + 3 + 3) / (4 * 16)),
        ("void", 1, "k=1", 0, 0.0, None, None),
    ],
)
example(
    "approx_crowded_partitions includes exactly one percent",
    storage_entries=[
        make_storage_entry("t", f"{directory}/{file_index}")
        for directory, file_count in {"a": 296, "b": 3, "c": 1, "_delta_log": 9}.items()
        for file_index in range(file_count)
    ],
    gives=[(1, "t", "a", 300, 296), (1, "t", "b", 300, 3)],
)
example(
    "partition_key_profile decodes values once and keeps a plus",
    storage_entries=make_listing_entries(
        "t",
        {
            "k=%41/f": 1,
            "k=A/f": 2,
            "k=a+b/f": 3,
            "k=%2541/f": 1,
            f"k={NULL}/m={NULL}/f": 9,
            "k=x": 5,
        },
    ),
    gives=[("t", 1, "k", 5, 16, 3, 9, "A", 3), ("t", 2, "m", 1, 9, 0, 9, None, None)],
)
example(
    "partition_layout_check wants every level in its place",
    table_details=[
        make_table_detail("deep", location="t", partition_columns=["y", "m"]),
        make_table_detail("flat", location="t"),
    ],
    storage_entries=make_listing_entries(
        "t",
        {
            "y=1/m=1/a": 1,
            "y=1/m=1/b": 2,
            "y=1/m=2/c": 4,
            "m=1/y=1/d": 8,
            "y=1/e": 16,
            "f": 32,
            "_g": 1,
        },
    ),
    gives=[
        (1, *DB, "deep", 2, 6, 2, 3, 56, "f"),
        (1, *DB, "flat", 0, 6, 0, 5, 31, "m=1/y=1/d"),
    ],
)
example(
    "log_health counts gaps, cut lines and broken checkpoints",
    log_lines=[
        *commit("t", 2, add("a", 1)),
        *commit("t", 3, '{"add"', "[]"),
        *commit("t", 6, {}),
        *commit("u", 0, {}),
    ],
    log_checkpoints=[
        {"table_root": "t", "version": version, "shard": shard, "shard_count": 2}
        for version, shard in ((2, 1), (2, 2), (6, 2))
    ],
    gives=[("t", 2, 6, 3, 2, 2, 2, 1, 2), ("u", 0, 0, 1, 0, 0, None, 0, 1)],
)
example(
    "row_counts_from_log is unknown without statistics, and leaves out damaged logs",
    log_lines=[
        *commit("t", 0, counted("a", 1, 145_000), add("old", 1)),
        *commit("t", 1, remove("old")),
        *commit("vague", 0, counted("a", 1, 7), add("b", 1)),
        *commit("empty", 0, operation("CREATE")),
        *commit("gap", 1, counted("a", 1, 7)),
    ],
    gives=[
        ("t", 1, 0, 145_000, 0.15),
        ("vague", 2, 1, 7, None),
        ("empty", 0, 0, 0, 0.0),
    ],
)
example(
    "live_partition_stats sorts the keys of a partition",
    log_lines=commit(
        "t",
        0,
        counted("a", 1, 10, partitionValues={"y": "a/b", "m": None}),
        counted("b", 2, 20, partitionValues={"m": None, "y": "a/b"}),
        counted("c", 1, 5),
        add("d", 0),
    ),
    gives=[("t", f"m={NULL}/y=a/b", 2, 3, 30, 0.75), ("t", "", 2, 1, None, 0.25)],
)
example(
    "stale_table_details counts a commit at the very start of the run",
    table_details=[
        make_table_detail(
            name, format="delta", location="t/", num_files=num_files, size_bytes=size
        )
        for name, num_files, size in (
            ("right", 2, 3),
            ("behind", 1, 1),
            ("blank", None, 3),
        )
    ],
    log_lines=[
        *commit("t", 0, add("a", 1), at=days_ago(1)),
        *commit("t", 1, add("b", 2)),
        *commit("t", 2, add("c", 4), at=days_ago(0, 1)),
    ],
    gives=[(1, *DB, "behind", 1, 1, 1, 2, 3), (1, *DB, "blank", None, 3, 1, 2, 3)],
)
example(
    "unusual_commits lets exactly ten times the median pass",
    log_lines=[
        line
        for table_root, sizes in {
            "t": (9, 10, 90, 110, 1000, 1001, 0),
            "few": (1, 1, 1, 1000),
        }.items()
        for version, size in enumerate(sizes)
        for line in commit(table_root, version, add("f", size))
    ],
    gives=[
        ("t", 0, "UNKNOWN", 9, 100.0, 0.09, "low"),
        ("t", 5, "UNKNOWN", 1001, 100.0, 10.01, "high"),
    ],
)

ARRAY_COLUMNS = [
    ("é", {"type": "array", "elementType": "int"}, True),
    ("b", "int", True),
]
REORDERED_ARRAY_COLUMNS = [
    ("b", "int", True),
    ("é", {"elementType": "int", "type": "array"}, True),
    ("b", "date", True),
]
ALTERED_COLUMNS = [("z", "int", True), ("b", "int", False), ("a", "int", True)]
example(
    "schema_changes ignores spelling and column order, but not the order of partition columns",
    log_lines=[
        *commit("t", 0, make_metadata_action(ARRAY_COLUMNS, ["é", "b"], {"p": "1"})),
        *commit(
            "t",
            1,
            make_metadata_action(
                REORDERED_ARRAY_COLUMNS,
                ["é", "b"],
                {"p": "1"},
                indent=1,
                ensure_ascii=False,
            ),
        ),
        *commit(
            "t",
            4,
            operation("ALTER"),
            make_metadata_action(ALTERED_COLUMNS, ["b", "é"], {"p": "2", "n": ""}),
        ),
        *commit("t", 5, {"metaData": {"schemaString": '{"fields": [{"name": "z"}'}}),
    ],
    gives=[
        ("t", 4, 1, START, "ALTER", "a,z", "é", "b", "é,b", "b,é", "n,p"),
        ("t", 5, 4, START, None, "", "a,b,z", "", "b,é", "", "n,p"),
    ],
)
example(
    "missing_live_files excuses unreadable folders and ignores later and borrowed files",
    storage_entries=make_listing_entries("s3://t", {"a b+c": 1}),
    listing_failures=[make_error_entry("s3://t", "k=1/")],
    log_lines=[
        *commit(
            "s3://t",
            0,
            add("a%20b+c", 1),
            add("k=1/f", 2),
            add("k=10/f", 3),
            add("s3://other/f", 4),
        ),
        *commit("s3://t", 1, add("later", 5), remove("k=10/f"), at=days_ago(0, 1)),
    ],
    gives=[
        ("s3://t", "s3://t/k=1/f", 1, 2, 0, "unlisted"),
        ("s3://t", "s3://t/k=10/f", 1, 3, 0, "missing"),
    ],
)
example(
    "retention_what_if releases a file at exactly the end of the period",
    log_lines=[
        *commit("t", 0, add("a", 1), add("b", 2), add("back", 4), at=days_ago(99)),
        *commit(
            "t",
            1,
            remove("a"),
            remove("back"),
            remove("never added", size=8),
            at=days_ago(7),
        ),
        *commit("t", 2, remove("b"), add("back", 4), at=days_ago(7, 1)),
        *commit("damaged", 3, "cut"),
    ],
    gives=[
        ("t", 0, 2, 3, 0, 0),
        ("t", 1, 2, 3, 0, 0),
        ("t", 7, 1, 1, 1, 2),
        ("t", 30, 0, 0, 2, 3),
        ("t", 90, 0, 0, 2, 3),
    ],
)

CATALOG_TABLE_DETAILS = [
    make_table_detail("kept", 1, catalog="c1", location="s3://kept"),
    make_table_detail("elsewhere", 2, catalog="c2", location="s3://elsewhere"),
    make_table_detail(
        "clone", 3, catalog="c2", database="other", location="s3://clone"
    ),
    make_table_detail(
        "source", 1, catalog="c2", database="other", location="s3://source"
    ),
    make_table_detail(
        "dropped", 1, catalog="c3", database="dropped", location="s3://kept/dropped"
    ),
]
example(
    "orphaned_storage judges each database by the last run that covered it, and warns of borrowed files",
    database_listings=[
        *CATALOG_TABLE_DETAILS,
        make_table_detail("", 2, "x", "c3"),
        make_table_detail("", 2, "y", "c3"),
    ],
    table_listings=CATALOG_TABLE_DETAILS,
    table_details=CATALOG_TABLE_DETAILS,
    storage_entries=[
        row
        for table in CATALOG_TABLE_DETAILS
        for row in make_listing_entries(table["location"], {"a b": 1, "c": 2})
    ],
    log_lines=[
        *commit("s3://clone", 0, add("s3://source/a%20b", 1)),
        *commit("s3://gone", 0, add("s3://source/c", 2)),
    ],
    gives=[
        ("s3://source", 1, 2, 3, 1, 1, False),
        ("s3://kept/dropped", 1, 2, 3, 0, 0, True),
    ],
)
example(
    "time_travel_horizon checks borrowed files, ignores idle removes and gives every log a row",
    storage_entries=[
        *make_listing_entries("s3://own", {"f": 1}),
        *(
            make_storage_entry(f"s3://{name}", "_delta_log/0.json", 1)
            for name in ("robbed", "pure clone", "locked")
        ),
    ],
    listing_failures=[
        make_error_entry("s3://own", "_tmp/"),
        make_error_entry("s3://locked", "k=1/"),
    ],
    log_lines=[
        *commit("s3://own", 0, add("lost", 1)),
        *commit("s3://own", 1, remove("lost")),
        *commit("s3://own", 2, add("f", 1)),
        *commit("s3://own", 3, remove("lost")),
        *commit("s3://robbed", 0, add("s3://own/lost", 1)),
        *commit("s3://pure clone", 0, add("s3://own/f", 1)),
        *commit("s3://locked", 0, add("k=1/f", 1)),
        *commit("s3://never walked", 0, add("f", 1)),
        *commit("s3://gap", 1, add("f", 1)),
    ],
    gives=[
        ("s3://own", 1, 3, 1, 1, 0, "trimmed"),
        ("s3://robbed", 1, 0, None, 1, 0, "broken"),
        ("s3://pure clone", 1, 0, 0, 0, 0, "intact"),
        ("s3://locked", 1, 0, None, 0, 1, "unverified"),
        ("s3://never walked", None, 0, None, 0, 1, "unverified"),
        ("s3://gap", None, None, None, None, None, "damaged_log"),
    ],
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Submit the selected examples to a thread pool before their tests run, and yield futures keyed by title."""

    def run_report(case: Example, lake_dir) -> pa.Table:
        return all_queries()[case.report](
            spark, write_lake(spark, lake_dir, **case.tables).folder
        ).toArrow()

    titles = [
        item.callspec.params["title"]
        for item in request.session.items
        if item.originalname == "test_example"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            title: pool.submit(
                run_report, EXAMPLES[title], tmp_path_factory.mktemp("example")
            )
            for title in titles
        }


@pytest.mark.parametrize("title", EXAMPLES)
def test_example(title, results):
    actual = results[title].result()
    expected = [
        dict(zip(actual.column_names, row, strict=True))
        for row in EXAMPLES[title].expected
    ]
    assert_tables_equal(actual, pa.Table.from_pylist(expected, actual.schema))
