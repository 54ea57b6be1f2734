"""Table statistics and rankings computed from catalog metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions import units
from lakesounder.functions.columns import ColumnLike, flag, total
from lakesounder.functions.json_text import with_parsed_json
from lakesounder.scaling.frames import union_all
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.ordering import (
    with_row_number_in_few_groups,
    with_running_totals,
)
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.schemas import DATABASE_KEY, RUN_TABLE_KEY, TABLE_KEY

DELTA = "delta"
ALL = "*"


def listed_tables(listings: DataFrame) -> DataFrame:
    """Return the distinct tables and permanent views per run. Temporary views have no database and are excluded."""
    return (
        listings.filter(F.col("database_name") != "").select(*RUN_TABLE_KEY).distinct()
    )


def current_tables(databases: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``listed_tables`` for the latest run of each catalog. A run may cover only some catalogs."""
    latest_runs = databases.groupBy("catalog_name").agg(F.max("run_id").alias("run_id"))
    qualified_name = F.struct("database_name", "table_name")
    return listed_tables(
        join_lookup(
            listings,
            latest_runs,
            ["run_id", "catalog_name"],
            qualified_name,
            "left_semi",
        )
    )


def filter_latest_run_per_database(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Keep the rows from the latest run covering each database. Coverage is inferred from ``df`` and ``other_dfs``.

    A run covers either a full catalog or a single database. A run with several databases in a catalog is therefore a
    full scan, and any database missing from it has been dropped. Other runs imply nothing about missing databases.
    """
    run_databases = union_all(
        [source_df.select("run_id", *DATABASE_KEY) for source_df in (df, *other_dfs)]
    )
    scanned_databases = materialize(
        run_databases.filter(F.col("database_name") != "").distinct()
    )
    full_scans = (
        scanned_databases.groupBy("run_id", "catalog_name")
        .count()
        .filter(F.col("count") > 1)
    )
    latest_full_scans = full_scans.groupBy("catalog_name").agg(
        F.max("run_id").alias("last_whole")
    )
    latest_database_scans = scanned_databases.groupBy(*DATABASE_KEY).agg(
        F.max("run_id").alias("run_id")
    )
    current_runs = join_lookup(
        latest_database_scans,
        latest_full_scans,
        ["catalog_name"],
        "database_name",
        "left",
    )
    current_runs = current_runs.filter(
        F.col("run_id") >= F.coalesce("last_whole", "run_id")
    ).drop("last_whole")
    return join_lookup(
        df, current_runs, ["run_id", *DATABASE_KEY], "table_name", "left_semi"
    )


def described(details: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Select the key and given columns of each successfully described table per run, deduplicated."""
    return (
        details.filter(F.col("error").isNull())
        .select(*RUN_TABLE_KEY, *columns)
        .distinct()
    )


def declared_partition_columns() -> Column:
    """Return a table's partition columns aliased as ``declared``, replacing null with an empty array."""
    return F.coalesce("partition_columns", F.array().cast("array<string>")).alias(
        "declared"
    )


def partition_flag() -> Column:
    """Return 1 if a table declares a partition column, otherwise 0."""
    return flag(F.array_size("partition_columns") > 0).alias("partition_flag")


def table_stats(details: DataFrame) -> DataFrame:
    """Compute the size in GB, average file size and partition flag of each described table per run."""
    column_list = F.array_join("partition_columns", ",").alias("partition_columns")
    return described(
        details,
        "format",
        "location",
        "size_bytes",
        "num_files",
        column_list,
        partition_flag(),
    ).select(
        *RUN_TABLE_KEY,
        "format",
        "location",
        "size_bytes",
        "num_files",
        units.gigabytes("size_bytes").alias("size_gb"),
        units.average_file_mb("size_bytes", "num_files").alias("avg_file_size_mb"),
        "partition_columns",
        "partition_flag",
    )


def description_status(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Return each listed table's ``status``: described, failed or missing. Only described tables have details."""
    succeeded = F.col("error").isNull()
    detail_columns = [
        F.when(succeeded, F.col(name)).alias(name)
        for name in ("format", "location", "num_files", "size_bytes")
    ]
    status = F.when(succeeded, "described").otherwise("failed").alias("status")
    describe_results = details.select(
        *RUN_TABLE_KEY, status, "error", *detail_columns
    ).distinct()
    return (
        listed_tables(listings)
        .join(describe_results, list(RUN_TABLE_KEY), "left")
        .fillna({"status": "missing"})
    )


def describe_database(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Return ``description_status`` with ``detail_count``, the number of described tables per run and database."""
    tables = materialize(description_status(listings, details))
    run_database_key = ["run_id", *DATABASE_KEY]
    counts = tables.groupBy(*run_database_key).agg(
        F.count_if(F.col("status") == "described").alias("detail_count")
    )
    return join_lookup(tables, counts, run_database_key, "table_name")


def tables_per_database(tables: DataFrame) -> DataFrame:
    """Rank databases by table count. Expects one row per table."""
    counts = tables.groupBy(*DATABASE_KEY).agg(F.count("*").alias("table_count"))
    return with_row_number_in_few_groups(
        counts, [], [F.desc("table_count"), *DATABASE_KEY], "sort_position"
    )


def top_tables(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the largest tables by exact size in bytes, with null sizes last. Expects one row per table."""
    sort_order = [F.desc_nulls_last("size_bytes"), *TABLE_KEY]
    rank = (
        F.row_number()
        .over(Window.orderBy(*sort_order))
        .cast("bigint")
        .alias("sort_position")
    )
    return (
        stats.orderBy(*sort_order)
        .limit(limit)
        .select(*TABLE_KEY, "size_gb", "partition_flag", rank)
    )


def top_tables_per_database(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return each database's largest tables and their share of its total size. Expects one row per table."""
    table_sizes = materialize(
        stats.dropna(subset="size_bytes").select(
            *TABLE_KEY, "size_bytes", "size_gb", "partition_flag"
        )
    )
    database_bytes = table_sizes.groupBy(*DATABASE_KEY).agg(
        F.sum("size_bytes").alias("database_bytes")
    )
    # Spark pushes the rank limit below the shuffle, so each task shuffles only its top rows even for a large database.
    rank = F.row_number().over(
        Window.partitionBy(*DATABASE_KEY).orderBy(F.desc("size_bytes"), "table_name")
    )
    largest_tables = table_sizes.withColumn("sort_position", rank).filter(
        F.col("sort_position") <= limit
    )
    return largest_tables.join(database_bytes, list(DATABASE_KEY)).select(
        *TABLE_KEY,
        F.col("sort_position").cast("bigint"),
        "size_gb",
        "partition_flag",
        F.try_divide("size_bytes", "database_bytes").alias("database_share"),
    )


def storage_concentration(stats: DataFrame) -> DataFrame:
    """Rank all tables by size and add running totals. Expects one row per table."""
    ranked = with_running_totals(
        stats.dropna(subset="size_bytes").select(*TABLE_KEY, "size_bytes"),
        by=[],
        order=[F.desc("size_bytes"), *TABLE_KEY],
        running={"sort_position": F.lit(1), "cumulative_bytes": "size_bytes"},
        totals={"lake_bytes": "size_bytes"},
    )
    return ranked.withColumn(
        "cumulative_share", F.try_divide("cumulative_bytes", "lake_bytes")
    ).drop("lake_bytes")


def storage_rollup(stats: DataFrame) -> DataFrame:
    """Roll up each run's table, file and byte counts to the database, catalog and lake levels."""
    has_size_stats = F.col("size_bytes").isNotNull() & F.col("num_files").isNotNull()
    measures = {
        "table_count": F.count("*"),
        "delta_tables": F.count_if(F.col("format") == DELTA),
        "partitioned_tables": total("partition_flag"),
        "unsized_tables": F.count_if(~has_size_stats),
        "total_files": total("num_files", has_size_stats),
        "total_bytes": total("size_bytes", has_size_stats),
    }
    grouping_sets = [["run_id", *DATABASE_KEY], ["run_id", "catalog_name"], ["run_id"]]
    databases = stats.groupBy(*grouping_sets[0]).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    rolled_up = databases.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    level = F.when(F.col("catalog_name").isNull(), "lake").when(
        F.col("database_name").isNull(), "catalog"
    )
    return rolled_up.select(
        "run_id",
        level.otherwise("database").alias("level"),
        *(F.coalesce(name, F.lit(ALL)).alias(name) for name in DATABASE_KEY),
        *measures,
        units.average_file_mb("total_bytes", "total_files").alias("avg_file_size_mb"),
    )


def table_property_usage(details: DataFrame) -> DataFrame:
    """Count the tables, databases and bytes for each table property key and value, per run and catalog."""
    tables = described(
        details.filter(F.col("properties").isNotNull()), "size_bytes", "properties"
    )
    return (
        with_parsed_json(tables, "properties", "map<string, string>", "pairs")
        .select(
            "run_id",
            *DATABASE_KEY,
            "size_bytes",
            F.explode("pairs").alias("property_key", "property_value"),
        )
        .groupBy("run_id", "catalog_name", "property_key", "property_value")
        .agg(
            F.count("*").alias("table_count"),
            F.count_distinct("database_name").alias("database_count"),
            total("size_bytes").alias("total_bytes"),
        )
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's exact row count, also in millions. Counts all tables in one job without reading columns."""
    counts = [
        df.agg(F.lit(name), F.count("*")).toDF("table_name", "row_count")
        for name, df in tables.items()
    ]
    return union_all(counts).withColumn("row_count_mm", units.millions("row_count"))
