import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakesounder.sources import catalog
from tests.comparing import collect_sorted_rows
from tests.lakes import make_df

DATABASES = ["2024", "select", "without_tables"]
TABLES = [("2024", "order"), ("2024", "v"), ("select", "1st")]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("catalog") / "a b+é%20"
    for name in DATABASES:
        spark.sql(f"CREATE DATABASE `{name}`")
    spark.sql(
        f"CREATE TABLE `2024`.`order` (Location int, y int, m int) USING PARQUET PARTITIONED BY (y, m) "
        f"LOCATION '{table_dir}' COMMENT 'all orders' TBLPROPERTIES ('owner.team' = 'billing')"
    )
    spark.sql("CREATE VIEW `2024`.v AS SELECT 1 AS one")
    spark.sql("CREATE TABLE `select`.`1st` (id int) USING csv")
    spark.range(1).createOrReplaceTempView("fleeting")
    return str(table_dir)


def test_quotes_identifiers_with_special_characters():
    assert catalog.quoted("a.b", "c`; DROP") == "`a.b`.`c``; DROP`"


@pytest.mark.parametrize("page_size", [2, 1000])
def test_listing_excludes_temp_views_and_preserves_current_database(
    spark, location, monkeypatch, page_size
):
    monkeypatch.setattr(catalog, "PAGE_SIZE", page_size)
    is_test_database = F.col("database_name").isin(DATABASES)
    contents_df = catalog.catalog_contents(
        catalog.list_databases(spark).filter(is_test_database)
    )
    expected = [(name, "", "database") for name in DATABASES] + [
        (*name, "table") for name in TABLES
    ]
    assert collect_sorted_rows(contents_df) == sorted(
        ("spark_catalog", *row) for row in expected
    )
    assert (
        collect_sorted_rows(
            catalog.catalog_tables(spark).filter(is_test_database),
            "database_name",
            "table_name",
        )
        == TABLES
    )
    assert spark.catalog.currentDatabase() == "default"


def test_missing_database_raises_on_direct_lookup_but_not_in_bulk_listing(spark):
    with pytest.raises(AnalysisException):
        catalog.list_tables(spark, "gone").collect()
    missing_df = make_df(
        spark, [("spark_catalog", "gone")], "catalog_name string, database_name string"
    )
    assert catalog.list_tables_in_databases(missing_df).isEmpty()


def test_returns_metadata_or_error_per_table(spark, location):
    names_df = make_df(
        spark,
        [("spark_catalog", *name) for name in [*TABLES, ("2024", "gone")]],
        catalog.TABLE_NAMES_SCHEMA,
    )
    entries = {
        row.table_name: row for row in catalog.catalog_entries(names_df).collect()
    }

    order = entries["order"]
    assert (order.format, order.partition_columns, order.description) == (
        "parquet",
        ["y", "m"],
        "all orders",
    )
    assert (
        order.location.endswith(location) and order.created_at and order.error is None
    )
    assert json.loads(order.properties) == {"owner.team": "billing"}
    assert (entries["1st"].format, entries["1st"].partition_columns) == ("csv", [])
    assert (entries["v"].error, entries["v"].location) == (catalog.VIEW_ERROR, None)
    assert "TABLE_OR_VIEW_NOT_FOUND" in entries["gone"].error


def test_fallback_returns_same_entries_when_json_describe_is_unsupported(
    spark, location, monkeypatch
):
    def raise_unsupported(*_):
        raise AnalysisException("not supported")

    names_df = make_df(
        spark, [("spark_catalog", *name) for name in TABLES], catalog.TABLE_NAMES_SCHEMA
    )
    expected = collect_sorted_rows(catalog.catalog_entries(names_df).drop("created_at"))
    monkeypatch.setattr(catalog, "_facts_from_json", raise_unsupported)
    assert (
        collect_sorted_rows(catalog.catalog_entries(names_df).drop("created_at"))
        == expected
    )
