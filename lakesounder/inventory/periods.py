"""SCD Type 2 history of table statistics, with one row per period of unchanged values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions.columns import flag
from lakesounder.inventory.store import Inventory
from lakesounder.operators.tables import described
from lakesounder.sources.schemas import TABLE_KEY

STATS_HISTORY = "tbl_details_history"
TRACKED_COLUMNS = ("id", "location", "num_files", "size_bytes")


def save_stats_history(inventory: Inventory, details: DataFrame) -> None:
    """Extend each table's open period with the given runs, or close it and open a new one if tracked values changed.

    A period is valid from ``from_run_id`` (inclusive) to ``to_run_id`` (exclusive) and stores the ``run_ids`` that
    observed it. This lets a late-arriving record split the period that it falls in, and makes saves idempotent.
    """
    min_run_id = details.agg(F.min("run_id")).first()[0]
    ends_before_batch = F.coalesce(
        F.col("to_run_id") <= F.lit(min_run_id), F.lit(False)
    )

    def merge_periods(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.filter(ends_before_batch).unionByName(
            _rebuild_periods(
                existing_df.filter(~ends_before_batch).unionByName(incoming_df)
            )
        )

    observations_df = described(details, *TRACKED_COLUMNS).select(
        *TABLE_KEY,
        F.col("run_id").alias("from_run_id"),
        F.lit(None).cast("bigint").alias("to_run_id"),
        *TRACKED_COLUMNS,
        F.lit(1).cast("bigint").alias("observations"),
        F.array("run_id").alias("run_ids"),
    )
    inventory.table(STATS_HISTORY).merge(observations_df, merge_periods)


def _rebuild_periods(periods_df: DataFrame) -> DataFrame:
    """Explode periods to one row per run, then use window functions to regroup consecutive runs with equal values."""
    run_window = Window.partitionBy(*TABLE_KEY).orderBy("run_id")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    return (
        periods_df.repartition(*TABLE_KEY)
        .select(*TABLE_KEY, *TRACKED_COLUMNS, F.explode("run_ids").alias("run_id"))
        .distinct()
        .withColumn(
            "changed",
            flag(~tracked_values.eqNullSafe(F.lag(tracked_values).over(run_window))),
        )
        .withColumn("period", F.sum("changed").over(run_window))
        .groupBy(*TABLE_KEY, "period", *TRACKED_COLUMNS)
        .agg(
            F.min("run_id").alias("run_id"),
            F.count("*").alias("observations"),
            F.sort_array(F.collect_list("run_id")).alias("run_ids"),
        )
        .withColumn("to_run_id", F.lead("run_id").over(run_window))
        .withColumnRenamed("run_id", "from_run_id")
        .drop("period")
    )
