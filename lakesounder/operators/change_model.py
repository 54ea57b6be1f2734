"""Predict which tables will change before the next run, to prioritize expensive file listings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.functions import units
from lakesounder.functions.columns import coalesce_zero
from lakesounder.operators.runs import with_run_metadata
from lakesounder.operators.tables import described
from lakesounder.scaling.scratch import materialize
from lakesounder.sources.schemas import RUN_TABLE_KEY, TABLE_KEY

FEATURE_COLUMNS = (
    "log_idle_days",
    "log_age_days",
    "log_active_days",
    "log_files",
    "change_rate",
)

_REGULARIZATION = 0.002
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


def build_change_examples(details: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one example per run and table with a known modification time.

    Each row has a ``split``, the label ``changed`` and the ``FEATURE_COLUMNS``. Only the label uses future data. The
    latest run is used for scoring, the previous run is the holdout set, and all earlier runs are used for training.
    """
    observations = described(
        details, "last_modified", "created_at", "num_files"
    ).dropna(subset="last_modified")
    table_window = Window.partitionBy(*TABLE_KEY).orderBy("run_id")

    def change_flag(other_time: Column) -> Column:
        return (other_time.over(table_window) != F.col("last_modified")).cast("int")

    def log_days_between(start_col: str, end_col: str) -> Column:
        return F.log1p(F.greatest(units.days_between(start_col, end_col), F.lit(0.0)))

    is_in_next_run = F.lead("run_id").over(table_window) == F.col("next_run_id")
    change_count = coalesce_zero(F.sum("just_changed").over(table_window))
    interval_count = F.count("just_changed").over(table_window)
    split = (
        F.when(F.col("later_runs") == 0, "score")
        .when(F.col("later_runs") == 1, "test")
        .otherwise("train")
    )
    return (
        with_run_metadata(observations, runs, "started_at", "next_run_id", "later_runs")
        .withColumn("just_changed", change_flag(F.lag("last_modified")))
        .select(
            *RUN_TABLE_KEY,
            split.alias("split"),
            F.when(is_in_next_run, change_flag(F.lead("last_modified"))).alias(
                "changed"
            ),
            log_days_between("last_modified", "started_at").alias("log_idle_days"),
            log_days_between("created_at", "started_at").alias("log_age_days"),
            log_days_between("created_at", "last_modified").alias("log_active_days"),
            F.log1p(coalesce_zero("num_files")).alias("log_files"),
            ((change_count + 0.5) / (interval_count + 1)).alias("change_rate"),
        )
    )


def predict_changes(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the labelled training rows and predict each row's ``probability`` of change."""
    examples = materialize(examples)
    training = examples.filter(
        (F.col("split") == "train") & F.col("changed").isNotNull()
    )
    return examples.select(
        *RUN_TABLE_KEY,
        "split",
        "changed",
        _fit_change_probability(training).alias("probability"),
    )


def _fit_change_probability(training: DataFrame) -> Column:
    base_rate = training.agg(F.avg("changed")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        return F.lit(0.5 if base_rate is None else base_rate)
    estimator = LogisticRegression(
        labelCol="changed",
        regParam=_REGULARIZATION,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(
        training.select(
            "changed", array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features")
        )
    )
    margin = model.intercept + sum(
        F.col(name) * float(weight)
        for name, weight in zip(FEATURE_COLUMNS, model.coefficients)
    )
    return 1 / (1 + F.exp(-margin))


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout mean squared error of the model and of a training-mean baseline."""
    holdout_label = F.when(F.col("split") == "test", F.col("changed"))
    training_mean = F.avg(F.when(F.col("split") == "train", F.col("changed")))
    # Labels are 0 or 1, so the error of a constant prediction can be derived from the positive rate.
    baseline_error = (
        F.avg(holdout_label) * (1 - training_mean) ** 2
        + (1 - F.avg(holdout_label)) * training_mean**2
    )
    errors = predictions.agg(
        F.count(holdout_label).alias("test_rows"),
        F.avg((holdout_label - F.col("probability")) ** 2).alias("model_error"),
        baseline_error.alias("baseline_error"),
    )
    return errors.withColumn(
        "error_ratio", F.try_divide("model_error", "baseline_error")
    )
