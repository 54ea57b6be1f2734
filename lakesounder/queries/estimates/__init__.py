"""Reports based on approximate algorithms and machine learning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakesounder.inventory import Inventory, archive
from lakesounder.operators import change_model, copies, layouts, sketches, walks
from lakesounder.sources.lake import Lake

logger = logging.getLogger(__name__)


def approx_file_size_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate data file size quantiles for each listing."""
    return sketches.file_size_quantiles(
        walks.data_files(walks.distinct_files(Lake(spark, lake_dir).entries))
    )


def approx_files_ever_seen(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate each table's distinct file and partition counts across all runs, using only saved sketches."""
    inventory = Inventory.scratch(spark)
    archive.save_scan_sketches(
        inventory, walks.listed_files(Lake(spark, lake_dir).entries)
    )
    return sketches.estimate_distinct_files(
        inventory.table(archive.SCAN_SKETCHES).read()
    )


def approx_copied_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find pairs of near-duplicate table directories."""
    listed_files = walks.listed_files(
        walks.get_latest_entries(Lake(spark, lake_dir).entries)
    )
    return copies.find_copied_tables(walks.data_files(listed_files))


def cluster_table_layouts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster tables into five layout types by file count, file size and directory count."""
    return layouts.cluster_layouts(
        layouts.layout_features(walks.newest_data_files(Lake(spark, lake_dir).entries))
    )


def _predictions(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return change_model.predict_changes(
        change_model.build_change_examples(lake.details, lake.runs)
    )


def predict_table_change(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Predict the probability that each table changes before the next run, and log the holdout error."""
    predictions = _predictions(spark, lake_dir)
    test_rows, model_error, baseline_error, _ = change_model.compute_holdout_error(
        predictions
    ).first()
    logger.info(
        "Squared error on %d held-out rows: model %s, baseline %s",
        test_rows,
        model_error,
        baseline_error,
    )
    return predictions


def table_change_model_error(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare the change model's error on the holdout run with a baseline that always predicts the mean."""
    return change_model.compute_holdout_error(_predictions(spark, lake_dir))
