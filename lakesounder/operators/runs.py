"""The sequence of profiler runs. It has one row per run regardless of lake size, so it is safe to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_latest_run(df: DataFrame) -> Column:
    """Build a filter for the highest ``run_id`` in ``df``. Comparing against a literal enables predicate pushdown."""
    return F.col("run_id") == F.lit(df.agg(F.max("run_id")).first()[0])


def with_run_metadata(
    df: DataFrame, runs: DataFrame, *metadata_columns: str
) -> DataFrame:
    """Add run metadata to each row: any of ``started_at``, ``previous_run_id``, ``next_run_id``, ``later_runs``."""
    run_window = Window.orderBy("run_id")
    run_metadata = runs.withColumns(
        {
            "previous_run_id": F.lag("run_id").over(run_window),
            "next_run_id": F.lead("run_id").over(run_window),
            "later_runs": F.count("*").over(
                run_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    return df.join(
        F.broadcast(run_metadata.select("run_id", *metadata_columns)), "run_id"
    )
