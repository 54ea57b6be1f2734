"""Tests for small-file compaction of catalog tables."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakesounder.plans import compaction
from lakesounder.plans.compaction import CompactionError, compact_table
from lakesounder.plans.stored_profile import profile_stored_tables
from lakesounder.sources import catalog
from tests.crashes import SimulatedCrash

SMALL_FILE_BYTES = 20_000
NULL_PARTITION_DIR = "k=__HIVE_DEFAULT_PARTITION__"


@pytest.fixture
def database(spark, tmp_path, database_name):
    spark.sql(f"CREATE DATABASE {database_name} LOCATION '{tmp_path}/a b+c'")
    return database_name


def append(spark, database, partition_value, rows=6, files=2, partitioned=True):
    """Append pairs of duplicate rows with a map column, a dotted column name and a column shadowing Spark's `_metadata`."""
    columns = {
        "a.b": "id div 2",
        "m": "map('x', id div 2)",
        "_metadata": "md5(string(id div 2))",
    }
    df = spark.range(0, rows, 1, files).select(
        *(F.expr(expr).alias(name) for name, expr in columns.items())
    )
    writer = (
        df.withColumn("k", F.lit(partition_value).cast("string"))
        .write.format("parquet")
        .mode("append")
    )
    (writer.partitionBy("k") if partitioned else writer).saveAsTable(f"{database}.t")


def content(spark, database):
    return Counter(map(repr, spark.table(f"{database}.t").collect()))


def read_parquet_bytes(folder):
    return {
        file: file.read_bytes()
        for file in Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    }


def test_compaction_recovers_from_crash_and_preserves_original_files(
    spark, database, tmp_path, monkeypatch
):
    for partition_value, rows, files in (
        ("it's a/b%", 6, 3),
        ("it's a/b%", 4000, 1),
        (None, 6, 2),
        ("lone", 6, 1),
    ):
        append(spark, database, partition_value, rows, files)
    rows = content(spark, database)
    schema = spark.table(f"{database}.t").schema
    files = read_parquet_bytes(tmp_path)
    original_relocate = catalog.relocate_partitions

    def crash_during_relocation(table_name, partitions_df):
        original_relocate(
            table_name, partitions_df.filter(F.col("sub_path") == NULL_PARTITION_DIR)
        )
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(catalog, "relocate_partitions", crash_during_relocation)
        compact_table(spark, database, "t", SMALL_FILE_BYTES)
    assert content(spark, database) == rows

    result = compact_table(spark, database, "t", SMALL_FILE_BYTES)
    partitions = {row.sub_path: row for row in result.partitions.collect()}
    file_counts = {
        sub_path: (row.files_before, row.files_after)
        for sub_path, row in partitions.items()
    }
    assert file_counts == {
        "k=it%27s a%2Fb%25": (4, 2),
        NULL_PARTITION_DIR: (1, 1),
        "k=lone": (1, 1),
    }
    assert all(
        row.bytes_after == sum(map(len, read_parquet_bytes(row.location).values()))
        for row in partitions.values()
    )
    assert (
        max(files.values(), key=len)
        in read_parquet_bytes(partitions["k=it%27s a%2Fb%25"].location).values()
    )
    assert (content(spark, database), spark.table(f"{database}.t").schema) == (
        rows,
        schema,
    )
    assert (
        files.items() <= read_parquet_bytes(tmp_path).items()
        and result.superseded.count() == 4
    )

    (profile,) = profile_stored_tables(spark, database, ["t"]).overview.collect()
    assert (profile.row_count, profile.num_files) == (rows.total(), 4)
    assert (
        profile.size_bytes
        == sum(row.bytes_after for row in partitions.values())
        < profile.total_size_bytes
    )


def test_compacts_unpartitioned_table_to_target_file_size(spark, database, tmp_path):
    append(spark, database, "x", rows=12, files=6, partitioned=False)
    rows = content(spark, database)
    target_bytes = sum(map(len, read_parquet_bytes(tmp_path).values())) // 2
    (row,) = compact_table(
        spark, database, "t", target_bytes, target_bytes
    ).partitions.collect()
    assert (
        row.sub_path,
        row.files_before,
        row.files_after,
        content(spark, database),
    ) == ("", 6, 2, rows)


def test_checksum_mismatch_leaves_table_unchanged(
    spark, database, tmp_path, monkeypatch
):
    append(spark, database, "x")
    rows = content(spark, database)
    files = read_parquet_bytes(tmp_path)
    compute_checksums = compaction._checksums
    monkeypatch.setattr(
        compaction, "_checksums", lambda rows: compute_checksums(rows.limit(5))
    )
    with pytest.raises(CompactionError, match="do not hold the rows"):
        compact_table(spark, database, "t")
    assert (content(spark, database), read_parquet_bytes(tmp_path)) == (rows, files)


def test_rejects_table_with_transaction_log(spark, database, tmp_path):
    append(spark, database, "x")
    (tmp_path / "a b+c" / "t" / "_delta_log").mkdir()
    with pytest.raises(CompactionError, match="transaction log"):
        compact_table(spark, database, "t")
