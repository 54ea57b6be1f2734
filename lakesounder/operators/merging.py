"""Keyed merges of DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesounder.scaling.joins import join_lookup
from lakesounder.scaling.scratch import materialize

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` by key: replace matching rows, insert new ones and keep the rest.

    The source must be validated by ``with_rejection_reason`` or be valid by construction, as null keys never match.
    """
    return (
        target.join(source.select(*keys), list(keys), "left_anti")
        .unionByName(source)
        .select(*target.columns)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *tie_breakers: Column
) -> DataFrame:
    """Return the row with the highest ``run_id`` for each key, equivalent to upserting the runs in order.

    Spark keeps only each task's top row per key before the shuffle, so hot keys do not cause skew.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("run_id"), *tie_breakers)
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def combine_matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``combine`` to the union of the source and its matching target rows, and keep unmatched target rows."""
    source_keys = source.select(*keys)
    combined = combine(
        target.join(source_keys, list(keys), "left_semi").unionByName(source)
    )
    return (
        target.join(source_keys, list(keys), "left_anti")
        .unionByName(combined)
        .select(*target.columns)
    )


def add_up(target: DataFrame, increments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``increments`` into ``target`` by key, summing all non-key columns."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in keys]
    return target.unionByName(increments).groupBy(*keys).agg(*sums)


def with_rejection_reason(
    source: DataFrame, keys: Sequence[str], batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the source and add the ``reason`` each row cannot be upserted, or null for valid rows.

    A row is rejected if any key column is null, or if a different row has the same key. For a source with multiple
    batches, ``batch_columns`` lists the non-null columns that identify a batch; keys only conflict within a batch.
    """
    distinct_rows = materialize(source.distinct())
    group_keys = [*batch_columns, *keys]
    conflicts = (
        distinct_rows.dropna(subset=list(keys))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("_rivals"))
        .filter("_rivals > 1")
    )
    key_has_null = F.array_contains(
        F.array(*(F.col(key).isNull() for key in keys)), True
    )
    reason = F.when(key_has_null, NULL_KEY).when(
        F.col("_rivals").isNotNull(), CONFLICTING_KEY
    )
    with_conflict_counts = join_lookup(
        distinct_rows, conflicts, group_keys, F.struct(*distinct_rows.columns), "left"
    )
    return with_conflict_counts.select(*source.columns, reason.alias("reason"))
