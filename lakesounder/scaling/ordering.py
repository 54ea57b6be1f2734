"""Row numbers, running totals and medians within groups of any size.

A plain window processes a whole group in one task, so it is used only for groups whose row count is known to be small.
Larger groups are split into *blocks*: contiguous ranges of the sort order. Windows run within each block, and a second,
much smaller window over one row per block computes the offsets contributed by the other blocks.

Group keys must not be null, and the sort order must have no ties within a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakesounder.functions.columns import ColumnLike, as_column, coalesce_zero
from lakesounder.functions.units import integer_divide
from lakesounder.scaling.scratch import materialize, materialize_with_totals, stage
from lakesounder.scaling.skew import (
    SALT_COUNT,
    HotKeys,
    repartition_by_row_count,
    max_rows_per_key,
    num_partitions_for,
)

_BLOCK = "_block"
_MEMBER = "_member"


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    running: Mapping[str, ColumnLike],
    totals: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Add cumulative sums through the current row (``running``) and sums over the whole group (``totals``).

    The summed values must not be null. An empty ``by`` treats all rows as one group.
    """
    if not by:
        return with_running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], order, running, totals
        ).drop("_all")
    df, (num_rows,) = materialize_with_totals(df, F.lit(1))
    if num_rows <= max_rows_per_key(df.sparkSession) or not (
        hot_keys := HotKeys(df, by)
    ):
        return _sum_by_window(df, by, order, running, totals or {})
    tagged_df = hot_keys.with_slices(df)
    skewed_df = _range_partition(
        tagged_df.filter(F.col(SALT_COUNT) > 1), [*by, *order], hot_keys.slices
    )
    blocked_df = (
        tagged_df.filter(F.col(SALT_COUNT) == 1)
        .withColumn(_BLOCK, F.lit(0))
        .unionByName(skewed_df)
        .drop(SALT_COUNT)
    )
    return _sum_over_blocks(blocked_df, skewed_df, by, order, running, totals or {})


def with_totals_by_step(
    df: DataFrame,
    by: Sequence[str],
    step_col: str,
    running: Mapping[str, ColumnLike],
    max_rows: int | None = None,
) -> DataFrame:
    """Add running sums ordered by ``step_col``, a non-negative integer whose ranges define blocks without sampling.

    Groups that share the first column of ``by``, such as the series of one table, hold similar data and compress well
    together. They are therefore shuffled to the same partition, unless their combined row count is too large.

    ``df`` is read more than once, so it should be materialized. ``max_rows`` is an upper bound on its row count, used
    to choose the number of partitions.
    """

    def maybe_repartition(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            input_df
            if max_rows is None
            else repartition_by_row_count(input_df, keys, max_rows)
        )

    rows_per_key = max_rows_per_key(df.sparkSession)
    num_partitions = num_partitions_for(df.sparkSession, max_rows)
    leading_key = by[:1]
    if (max_rows is not None and max_rows <= rows_per_key) or not (
        hot_keys := HotKeys(df, leading_key, num_partitions or 0)
    ):
        return _sum_by_window(
            maybe_repartition(df, leading_key), by, [step_col], running, {}
        )
    is_hot = F.col(SALT_COUNT) > 1
    split_exprs = {
        _BLOCK: integer_divide(step_col, rows_per_key),
        _MEMBER: F.xxhash64(*by),
    }
    blocked_df = hot_keys.with_slices(df).withColumns(
        {name: F.when(is_hot, expr).otherwise(0) for name, expr in split_exprs.items()}
    )
    shuffled_df = maybe_repartition(
        blocked_df.drop(SALT_COUNT), [*leading_key, _MEMBER, _BLOCK]
    )
    return _sum_over_blocks(
        shuffled_df, blocked_df.filter(is_hot), [*by, _MEMBER], [step_col], running, {}
    ).drop(_MEMBER)


def with_totals_in_small_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    running: Mapping[str, ColumnLike],
) -> DataFrame:
    """Add running sums using a plain window. The caller must ensure that every group fits in one task."""
    return _sum_by_window(df, by, order, running, {})


def _range_partition(
    df: DataFrame, order: Sequence[ColumnLike], num_blocks: int
) -> DataFrame:
    # Spark picks range boundaries by sampling, so materialize the result to give every later step the same blocks.
    partitioned_df = df.repartitionByRange(num_blocks, *order)
    return materialize(partitioned_df.withColumn(_BLOCK, F.spark_partition_id()))


def _group_window(by: Sequence[str]) -> WindowSpec:
    # Spark sorts by a prefix of the first key where possible. Paths share common prefixes, so lead with a hash.
    return Window.partitionBy(F.xxhash64(*by), *by)


def _sum_by_window(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    running: Mapping[str, ColumnLike],
    totals: Mapping[str, ColumnLike],
) -> DataFrame:
    ordered_window = _group_window(by).orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in running.items()}
        | {name: F.sum(expr).over(full_window) for name, expr in totals.items()}
    )


def _sum_over_blocks(
    blocked_df: DataFrame,
    skewed_df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    running: Mapping[str, ColumnLike],
    totals: Mapping[str, ColumnLike],
) -> DataFrame:
    """Sum within each block, then add the offsets from the group's other blocks.

    ``skewed_df`` is the subset of ``blocked_df`` whose groups may span more than one block.
    """
    measures = {**running, **totals}
    offset_cols = {name: f"_elsewhere_{name}" for name in measures}
    block_key = [*by, _BLOCK]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        skewed_df.groupBy(*block_key)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            *block_key,
            *(
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in running
            ),
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(offset_cols[name])
                for name in totals
            ),
        )
    )
    return (
        _sum_by_window(blocked_df, block_key, order, running, totals)
        .join(stage(offsets_df), block_key, "left")
        .withColumns(
            {name: F.col(name) + coalesce_zero(offset_cols[name]) for name in measures}
        )
        .select(*blocked_df.drop(_BLOCK).columns, *measures)
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, by, order, {output_col: F.lit(1)})


def with_row_number_in_few_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    output_col: str,
    max_rows: int | None = None,
    storage_order: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Like ``with_row_number``, but with one shuffle, for a fixed number of groups (one per run, or just one).

    Each partition holds one range of the sort order for all groups, so rows that differ only in their group key are
    co-located and compress well. The row number is the row's index in its sorted partition plus an offset. There is
    only one offset per partition and group, so the offsets can be broadcast.

    ``max_rows`` is an upper bound on the row count, used to choose the number of partitions. Each partition is stored
    sorted by ``storage_order``.
    """
    num_partitions = num_partitions_for(df.sparkSession, max_rows)
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*by, *order)
    indexed_df = sorted_df.withColumns(
        {_BLOCK: F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    indexed_df = stage(
        indexed_df.sortWithinPartitions(*storage_order) if storage_order else indexed_df
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats_df = (
        indexed_df.groupBy(_BLOCK, *by)
        .agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
        .coalesce(1)
    )
    offset = coalesce_zero(F.sum("_rows").over(preceding_window)) + 1 - F.col("_first")
    offsets_df = block_stats_df.select(_BLOCK, *by, offset.alias("_offset"))
    row_number = (F.col("_id") + F.col("_offset")).alias(output_col)
    return indexed_df.join(F.broadcast(offsets_df), [_BLOCK, *by]).select(
        *df.columns, row_number
    )


def with_row_number_and_count(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Add the 1-based row number (``position``) and group size (``group_rows``) needed for exact order statistics."""
    return with_running_totals(
        df, by, order, {"position": F.lit(1)}, {"group_rows": F.lit(1)}
    )


def median_of_ranked(value: ColumnLike) -> Column:
    """Return an aggregate for the exact median of rows that ``with_row_number_and_count`` has ranked by ``value``."""
    is_middle_row = (F.col("position") * 2 - F.col("group_rows")).between(0, 2)
    return F.avg(F.when(is_middle_row, as_column(value)))


def with_previous_value(
    df: DataFrame,
    by: Sequence[str],
    step_col: str,
    value: Column,
    output_col: str,
    use_blocks: bool = True,
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows, ordered by ``step_col``, a non-negative integer.

    Disable ``use_blocks`` for groups known to be small: it takes several shuffles, whereas a plain window takes one.
    """

    def get_previous_non_null(
        column: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        preceding_window = (
            _group_window(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(preceding_window)

    if not use_blocks:
        return df.withColumn(output_col, get_previous_non_null(value, by, step_col))

    block_key = [*by, _BLOCK]
    blocked_df = materialize(
        df.withColumn(
            _BLOCK, integer_divide(step_col, max_rows_per_key(df.sparkSession))
        )
    )
    last_in_block = F.max_by(value, F.when(value.isNotNull(), F.col(step_col)))
    carry_forward_df = blocked_df.groupBy(*block_key).agg(
        get_previous_non_null(last_in_block, by, _BLOCK).alias("_carried")
    )
    return (
        blocked_df.withColumn(
            output_col, get_previous_non_null(value, block_key, step_col)
        )
        .join(carry_forward_df.filter(F.col("_carried").isNotNull()), block_key, "left")
        .withColumn(output_col, F.coalesce(output_col, "_carried"))
        .drop(_BLOCK, "_carried")
    )
