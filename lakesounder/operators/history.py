"""Catalog and table changes across runs.

Windows here are partitioned by table, so each window partition holds at most one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions import paths, units
from lakesounder.operators.merging import get_latest_per_key
from lakesounder.operators.runs import is_latest_run, with_run_metadata
from lakesounder.operators.tables import described, listed_tables
from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.schemas import DATABASE_KEY, RUN_TABLE_KEY, TABLE_KEY

MIN_FORECAST_POINTS = 3


def catalog_changes(
    listings: DataFrame, details: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return tables added, dropped or recreated since the previous run. Renames are detected by table id."""
    tables = listed_tables(listings).join(
        described(details, "id"), list(RUN_TABLE_KEY), "left"
    )
    tables = materialize(
        with_run_metadata(tables, runs, "previous_run_id", "next_run_id")
    )
    previous_tables = tables.dropna(subset="next_run_id").select(
        F.col("next_run_id").alias("run_id"),
        *TABLE_KEY,
        F.struct("id").alias("earlier"),
    )
    current_tables = tables.dropna(subset="previous_run_id").select(
        *RUN_TABLE_KEY, F.struct("id").alias("later")
    )
    change_type = (
        F.when(F.col("earlier").isNull(), "added")
        .when(F.col("later").isNull(), "dropped")
        .when(F.col("earlier.id") != F.col("later.id"), "recreated")
    )
    changes = materialize(
        previous_tables.join(current_tables, list(RUN_TABLE_KEY), "full")
        .select(
            *RUN_TABLE_KEY,
            change_type.alias("change_type"),
            F.coalesce("later.id", "earlier.id").alias("id"),
        )
        .dropna(subset="change_type")
    )

    join_keys = ["run_id", *DATABASE_KEY, "id"]
    dropped = changes.filter(
        (F.col("change_type") == "dropped") & F.col("id").isNotNull()
    )
    old_names = dropped.groupBy(*join_keys).agg(F.min("table_name").alias("old_name"))
    return join_lookup(changes, old_names, join_keys, "table_name", "left").select(
        *RUN_TABLE_KEY,
        "change_type",
        F.when(F.col("change_type") == "added", F.col("old_name")).alias(
            "renamed_from"
        ),
    )


def stale_inventory_rows(
    listings: DataFrame, details: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return previously listed tables missing from the latest run, and whether a current table uses their location."""
    last_seen = (
        listed_tables(listings).groupBy(*TABLE_KEY).agg(F.max("run_id").alias("run_id"))
    )
    stale_tables = materialize(
        with_run_metadata(last_seen, runs, "later_runs").filter(F.col("later_runs") > 0)
    )
    stale_details = described(details, "location", "size_bytes").join(
        stale_tables, list(TABLE_KEY), "left_semi"
    )
    last_known = get_latest_per_key(stale_details, TABLE_KEY).drop("run_id")

    root = paths.without_trailing_slashes("location").alias("root")
    current_details = details.filter(is_latest_run(runs) & F.col("error").isNull())
    roots_in_use = current_details.select(root, F.lit(True).alias("in_use")).distinct()
    stale_with_root = materialize(
        stale_tables.join(last_known, list(TABLE_KEY), "left").withColumn("root", root)
    )
    return join_lookup(
        stale_with_root, roots_in_use, ["root"], F.struct(*TABLE_KEY), "left"
    ).select(
        *TABLE_KEY,
        F.col("run_id").alias("last_seen_run_id"),
        F.col("later_runs").alias("runs_missed"),
        "location",
        "size_bytes",
        F.col("in_use").isNotNull().alias("location_in_use"),
    )


def _size_observations(details: DataFrame, runs: DataFrame) -> DataFrame:
    sizes = described(details, "size_bytes", "num_files").dropna(subset="size_bytes")
    return with_run_metadata(sizes, runs, "started_at")


def table_growth(details: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the change in each table's bytes and file count since its last known size, skipping failed runs."""
    table_window = Window.partitionBy(*TABLE_KEY).orderBy("run_id")
    previous = F.lag(F.struct("run_id", "started_at", "size_bytes", "num_files")).over(
        table_window
    )
    bytes_change = F.col("size_bytes") - F.col("previous.size_bytes")
    return (
        _size_observations(details, runs)
        .withColumn("previous", previous)
        .filter(F.col("previous").isNotNull())
        .select(
            *RUN_TABLE_KEY,
            F.col("previous.run_id").alias("previous_run_id"),
            "size_bytes",
            bytes_change.alias("bytes_change"),
            (F.col("num_files") - F.col("previous.num_files")).alias("files_change"),
            F.try_divide(bytes_change, "previous.size_bytes").alias("growth_ratio"),
            F.try_divide(
                bytes_change, units.days_between("previous.started_at", "started_at")
            ).alias("bytes_per_day"),
        )
    )


def forecast_table_size(
    details: DataFrame, runs: DataFrame, horizon_days: float = 30
) -> DataFrame:
    """Forecast each table's size ``horizon_days`` after its last observation, using least-squares linear regression."""
    # Offset by each table's latest timestamp and minimum size to keep the sums small and avoid precision loss.
    table_window = Window.partitionBy(*TABLE_KEY)
    observations = _size_observations(details, runs).withColumns(
        {
            "day": units.days_between(
                F.max("started_at").over(table_window), "started_at"
            ),
            "excess": F.col("size_bytes") - F.min("size_bytes").over(table_window),
        }
    )
    size_varies = F.max("excess") > 0
    slope = F.when(size_varies, F.regr_slope("excess", "day")).otherwise(0.0)
    forecast = (
        F.min("size_bytes") + F.avg("excess") + slope * (horizon_days - F.avg("day"))
    )
    return (
        observations.groupBy(*TABLE_KEY)
        .agg(
            F.count_distinct("started_at").alias("times"),
            F.count("*").alias("observations"),
            slope.alias("bytes_per_day"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_bytes"),
            F.when(size_varies, F.regr_r2("excess", "day")).alias("r_squared"),
        )
        .filter(F.col("times") >= MIN_FORECAST_POINTS)
        .drop("times")
    )
