"""Skew-aware joins of a large DataFrame to a lookup table, where one join key may hold most of the rows."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakesounder.functions.columns import ColumnLike, coalesce_zero
from lakesounder.scaling.scratch import materialize_with_totals
from lakesounder.scaling.skew import SALT_COUNT, HotKeys

BROADCAST_SETTING = "spark.lakesounder.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16


class Lookup:
    """A lookup table with few rows per join key, prepared for joins with potentially skewed DataFrames.

    The table is materialized once and its size is estimated. A small table is broadcast, which avoids shuffling the
    other side. Otherwise, each hot key is salted across multiple tasks.

    Spark's built-in skew join optimization is not enough here: it is skipped whenever the next step could reuse the
    join's partitioning, which is the case for every report that goes on to group by table.
    """

    def __init__(self, lookup_df: DataFrame, on: Sequence[str]) -> None:
        self.facts, (size_bytes,) = materialize_with_totals(
            lookup_df, _estimate_row_bytes(lookup_df.schema)
        )
        self.on = list(on)
        self.is_empty = size_bytes == 0
        self.fits_broadcast = size_bytes <= _broadcast_limit(lookup_df.sparkSession)

    def narrowed(
        self,
        transform: Callable[[DataFrame], DataFrame],
        on: Sequence[str] | None = None,
    ) -> Lookup:
        """Return a filtered or projected copy that reuses the materialized data and size estimate.

        ``transform`` may also rename columns.
        """
        subset = copy.copy(self)
        subset.facts, subset.on = transform(self.facts), list(on or self.on)
        return subset

    def join(
        self,
        df: DataFrame,
        salt_by: ColumnLike,
        how: str = "inner",
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` (left) to the lookup table. ``salt_by`` is a column of ``df`` that varies within a join key.

        Detecting hot keys requires an extra read of the key columns of ``df``. If that would repeat a shuffle, pass a
        scan with a similar key distribution as ``skewed_like``.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be joined as {how!r}")
        if self.fits_broadcast:
            return df.join(F.broadcast(self.facts), self.on, how)

        # Assign each left row one salt, and replicate each lookup row for every salt of its key.
        hot_keys = HotKeys(df if skewed_like is None else skewed_like, self.on)
        salted_df = hot_keys.with_slices(df).withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), SALT_COUNT)
        )
        replicated_df = hot_keys.with_slices(self.facts).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT) - 1))
        )
        # The sort-merge join sorts by its first key. Hashes compare faster than paths, which share long prefixes.
        key_hash = F.xxhash64(
            *(F.col(name).cast(df.schema[name].dataType) for name in self.on)
        )
        left, right = (
            side.withColumn("_salt", key_hash.bitwiseXOR(F.col("_salt")))
            for side in (salted_df, replicated_df)
        )
        return (
            left.drop(SALT_COUNT)
            .join(right.drop(SALT_COUNT).hint("merge"), ["_salt", *self.on], how)
            .drop("_salt")
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: ColumnLike,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a single-use ``Lookup``."""
    return Lookup(lookup_df, on).join(df, salt_by, how)


def _broadcast_limit(spark: SparkSession) -> int:
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return int(
        spark.conf.get(
            BROADCAST_SETTING,
            str(-1 if broadcast_disabled else DEFAULT_BROADCAST_BYTES),
        )
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    def estimate_variable_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, (StringType, BinaryType)):
            return coalesce_zero(F.octet_length(field.name))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            # A number can take as little as two bytes in JSON, including its comma, but takes eight in memory.
            return coalesce_zero(F.octet_length(F.to_json(field.name))) * 4
        return F.lit(0)

    return sum(
        map(estimate_variable_bytes, schema), F.lit(_BYTES_PER_FIELD * len(schema))
    )
