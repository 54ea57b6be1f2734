"""Approximate statistics from bounded-size sketches that can be merged across tasks regardless of table size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesounder.functions import paths
from lakesounder.sources.schemas import WALK_KEY

SIZE_PERCENTILES = (10, 50, 90, 99)

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# 2**14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_REGISTERS = 14


def file_size_quantiles(files: DataFrame) -> DataFrame:
    """Compute the exact file count, min and max size, and approximate size percentiles for each walk."""
    fractions = [percent / 100 for percent in SIZE_PERCENTILES]
    quantiles = F.percentile_approx("size_bytes", fractions, _RANK_ACCURACY)
    return files.groupBy(*WALK_KEY).agg(
        F.count("*").alias("file_count"),
        F.min("size_bytes").alias("min_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        *(
            quantiles[index].alias(f"p{percent}_bytes")
            for index, percent in enumerate(SIZE_PERCENTILES)
        ),
    )


def walk_sketches(files: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of each walk's files and partitions. Duplicates in ``files`` have no effect."""
    sub_path = paths.first_segment("relative_path")
    partition = F.when(paths.counts_as_partition(sub_path), sub_path)
    return files.groupBy(*WALK_KEY).agg(
        F.hll_sketch_agg("relative_path", _HLL_LG_REGISTERS).alias("file_sketch"),
        F.hll_sketch_agg(partition, _HLL_LG_REGISTERS).alias("partition_sketch"),
    )


def merge_walk_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial sketches into one row per walk, for example to include late-arriving entries."""
    union_aggs = [
        F.hll_union_agg(name).alias(name)
        for name in ("file_sketch", "partition_sketch")
    ]
    return sketches.groupBy(*WALK_KEY).agg(*union_aggs)


def estimate_distinct_files(sketches: DataFrame) -> DataFrame:
    """Count each table's walks and estimate distinct files and partitions across them. Expects one row per walk."""
    return sketches.groupBy("table_path").agg(
        F.count("*").alias("walks"),
        F.hll_sketch_estimate(F.hll_union_agg("file_sketch")).alias("files_seen"),
        F.hll_sketch_estimate(F.hll_union_agg("partition_sketch")).alias(
            "partitions_seen"
        ),
    )
