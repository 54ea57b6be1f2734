"""Profile the partition count, sizes and skew that each candidate partition column would produce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakesounder.functions import units
from lakesounder.functions.columns import coalesce_zero, total
from lakesounder.scaling.frames import create_local_df, union_all
from lakesounder.sources.catalog import quoted

_CANDIDATES_SCHEMA = (
    "candidate int, table_name string, column_name string, grain string"
)


def partition_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the partition count and skew for each table, candidate column and grain.

    Integer and string columns are evaluated by value, dates and timestamps by UTC year, month and day. Nulls and empty
    strings go to the null partition. Each table is scanned once. The exact median is computed from a histogram of
    partition sizes: n rows produce at most sqrt(2n) distinct sizes, which bounds the input to the window function.
    """
    if not tables:
        raise ValueError("Name at least one table")
    spark = next(iter(tables.values())).sparkSession
    candidates = []
    size_dfs = [
        create_local_df(spark, [], "candidate int, is_null boolean, size bigint")
    ]
    for table_name, df in tables.items():
        candidate_structs = []
        for column_name, grain, value in _candidates(df.schema):
            candidate_structs.append(
                F.struct(
                    F.lit(len(candidates)).alias("candidate"),
                    value.cast("string").alias("value"),
                )
            )
            candidates.append(
                {
                    "candidate": len(candidates),
                    "table_name": table_name,
                    "column_name": column_name,
                    "grain": grain,
                }
            )
        if candidate_structs:
            values_df = df.select(F.inline(F.array(*candidate_structs))).fillna(
                {"value": ""}
            )
            value_counts = values_df.groupBy("candidate", "value").agg(
                F.count("*").alias("size")
            )
            size_dfs.append(
                value_counts.select(
                    "candidate", (F.col("value") == "").alias("is_null"), "size"
                )
            )

    stats_df = _compute_partition_size_stats(union_all(size_dfs))
    return (
        create_local_df(spark, candidates, _CANDIDATES_SCHEMA)
        .join(stats_df, "candidate", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("partitions_count", "null_rows")}
        )
        .withColumn("skew_ratio", F.col("largest_rows") / F.col("median_rows"))
        .drop("candidate")
    )


def _candidates(schema: StructType) -> Iterator[tuple[str, str, Column]]:
    for field in schema:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, (IntegralType, StringType)):
            yield field.name, "value", value
        elif isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
            date = (
                units.utc_date(value)
                if isinstance(field.dataType, TimestampType)
                else value.cast("date")
            )
            yield field.name, "year", F.year(date)
            yield field.name, "month", F.year(date) * 12 + F.month(date)
            yield field.name, "day", F.unix_date(date)


def _compute_partition_size_stats(partitions: DataFrame) -> DataFrame:
    size_histogram = partitions.groupBy("candidate", "size").agg(
        F.count("*").alias("partitions"),
        total("size", F.col("is_null")).alias("null_rows"),
    )
    window = Window.partitionBy("candidate")
    cumulative_df = size_histogram.withColumns(
        {
            "up_to": F.sum("partitions").over(window.orderBy("size")),
            "all": F.sum("partitions").over(window),
        }
    )
    is_median_bin = (2 * F.col("up_to") >= F.col("all")) & (
        2 * (F.col("up_to") - F.col("partitions")) <= F.col("all")
    )
    return cumulative_df.groupBy("candidate").agg(
        F.sum("partitions").alias("partitions_count"),
        F.sum("null_rows").alias("null_rows"),
        F.max("size").alias("largest_rows"),
        F.avg(F.when(is_median_bin, F.col("size"))).alias("median_rows"),
    )
