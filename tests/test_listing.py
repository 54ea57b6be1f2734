import os
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from lakesounder.sources import storage_tasks
from lakesounder.sources.listing import (
    UnreadableFolderError,
    list_storage,
    repartition_for_io,
)
from tests.comparing import collect_sorted_rows
from tests.lakes import make_df

FILES = {
    "part-0.parquet": 5,
    "_SUCCESS": 0,
    ".keep": 0,
    ".part-0.parquet.crc": 12,
    "_delta_log/0.json": 7,
    "k=a b+c%2F/é 😀*?[x]#.gz": 3,
    "colon:name": 1,
    "deep/" * 12 + "bottom": 9,
    **{f"wide/k={i}/f": i for i in range(9)},
    **{f"flat/{i}": 1 for i in range(9)},
}


@pytest.fixture
def root(tmp_path):
    table_dir = tmp_path / "my %41 table"
    for name, size in FILES.items():
        (table_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (table_dir / name).write_bytes(bytes(size))
    (table_dir / "hollow").mkdir()
    return table_dir


def create_locations_df(spark, *table_paths):
    return make_df(
        spark, [(path and str(path),) for path in table_paths], "table_path string"
    )


@pytest.mark.parametrize("budgets", [{}, {"folder_budget": 3, "entry_budget": 4}])
def test_listing_returns_each_entry_once_regardless_of_budgets(spark, root, budgets):
    os.utime(root / "_SUCCESS", ns=(0, 1_700_000_000_123_000_000))
    listing = list_storage(create_locations_df(spark, root, root, None), **budgets)
    assert collect_sorted_rows(
        listing.files(), "relative_path", "size_bytes"
    ) == sorted(FILES.items())
    assert collect_sorted_rows(listing.entries, "path") == sorted(
        (f"{path}{'/' * path.is_dir()}",) for path in root.rglob("*")
    )
    success_marker_df = listing.files().filter(F.col("name") == "_SUCCESS")
    assert collect_sorted_rows(
        success_marker_df.select(F.unix_millis("modified_at"))
    ) == [(1_700_000_000_123,)]


def test_uri_variants_and_nested_locations_are_listed_separately(spark, root):
    locations = [
        f"file:{root}/flat",
        f"file://{root}/flat//",
        f"{root}/wide",
        f"{root}/wide/k=1",
    ]
    entries_df = list_storage(
        create_locations_df(spark, *locations, root / "hollow")
    ).entries
    assert dict(collect_sorted_rows(entries_df.groupBy("table_path").count())) == dict(
        zip(locations, [9, 9, 18, 1])
    )
    assert (f"file://{root}/flat/0",) in collect_sorted_rows(entries_df, "path")


def test_listing_is_unaffected_by_later_storage_changes(spark, root):
    listing = list_storage(create_locations_df(spark, root))
    (root / "later").touch()
    assert listing.files().count() == len(FILES)


def test_listing_excludes_checksum_files_and_does_not_follow_symlinks(spark, tmp_path):
    spark.range(1, numPartitions=1).write.parquet(str(tmp_path / "t"))
    (tmp_path / "t" / "loop").symlink_to(tmp_path)
    assert any((tmp_path / "t").glob(".*.crc"))
    expected = sorted(
        (path.name,) for path in (tmp_path / "t").iterdir() if path.suffix != ".crc"
    )
    assert (
        collect_sorted_rows(
            list_storage(create_locations_df(spark, tmp_path / "t")).entries, "name"
        )
        == expected
    )


def test_unreadable_folder_raises_unless_skip_unreadable_is_set(spark, root):
    unreadable_locations = [f"{root}/_SUCCESS", f"{root}/gone", "unknown://host/table"]
    locations_df = create_locations_df(spark, root / "flat", *unreadable_locations)
    with pytest.raises(UnreadableFolderError, match="3 folder"):
        list_storage(locations_df)

    listing = list_storage(locations_df, skip_unreadable=True)
    assert listing.files().count() == 9
    assert collect_sorted_rows(listing.failures.dropna(), "path") == [
        (f"{location}/",) for location in unreadable_locations
    ]


def test_empty_input_returns_empty_listing(spark):
    assert list_storage(create_locations_df(spark)).files().count() == 0


@pytest.mark.parametrize(
    "starts, tasks", [(0, 1), (1, 1), (2, 2), (20_000, 2), (30_000, 4), (50_000, 6)]
)
def test_repartition_for_io_balances_tasks_across_cores(spark, starts, tasks):
    assert repartition_for_io(spark.range(10), starts).rdd.getNumPartitions() == tasks


def explore_in_process(location, entry_budget=1000):
    input_batch = pa.record_batch({"table_path": [location], "relative_path": [""]})
    return [
        row
        for batch in storage_tasks.explore([input_batch], 1000, entry_budget)
        for row in batch.to_pylist()
    ]


def test_resolver_reuses_local_file_system():
    resolver = storage_tasks.FileSystems()
    assert resolver.locate("/a/")[0] is resolver.locate("file:/b/")[0]


def test_task_returns_work_over_budget_as_pending(root):
    for folder, found_count, pending_count in (("flat", 4, 5), ("wide", 9, 9)):
        outcomes = Counter(
            row["outcome"]
            for row in explore_in_process(str(root / folder), entry_budget=4)
        )
        assert outcomes == {
            storage_tasks.FOUND: found_count,
            storage_tasks.PENDING: pending_count,
        }


def test_large_flat_folder_is_streamed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(storage_tasks, "_BATCH_ROWS", 100)
    for i in range(1000):
        (tmp_path / str(i)).touch()
    input_batch = pa.record_batch(
        {"table_path": [str(tmp_path)], "relative_path": [""]}
    )
    with patch.object(os, "lstat", wraps=os.lstat) as lstat_spy:
        batches = storage_tasks.explore([input_batch], 1, 300)
        assert len(next(batches)) == lstat_spy.call_count == 100
        assert [len(batch) for batch in batches] == [
            100
        ] * 9 and lstat_spy.call_count == 300


def test_unreadable_subfolder_does_not_affect_other_folders(root, monkeypatch):
    original_scandir = os.scandir

    def mock_scandir(folder):
        if Path(os.fsdecode(folder)).name == "wide":
            raise PermissionError("denied")
        return original_scandir(folder)

    monkeypatch.setattr(os, "scandir", mock_scandir)
    rows = explore_in_process(str(root))
    assert [
        row["relative_path"]
        for row in rows
        if row["outcome"] == storage_tasks.UNREADABLE
    ] == ["wide/"]
    assert {name for name in FILES if not name.startswith("wide/")} < {
        row["relative_path"] for row in rows
    }


def test_remote_uri_scheme_uses_matching_file_system(root, monkeypatch):
    connected_uris = []

    def mock_connect(uri):
        connected_uris.append(uri)
        return (
            fs.SubTreeFileSystem(str(root.parent.parent), fs.LocalFileSystem()),
            root.parent.name,
        )

    monkeypatch.setattr(
        storage_tasks.FileSystems, "connect", staticmethod(mock_connect)
    )
    rows = explore_in_process(f"s3a://bucket/{root.name}/")
    assert {
        row["relative_path"]: row["size_bytes"]
        for row in rows
        if not row["relative_path"].endswith("/")
    } == FILES
    assert connected_uris == ["s3://bucket/"]
