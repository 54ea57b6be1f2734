"""Partitioning schemes for large saved tables, so that a save reads and rewrites only the affected partitions."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakesounder.functions import units

PARTITION_BYTES_SETTING = "spark.lakesounder.savedPartitionBytes"
DEFAULT_PARTITION_BYTES = 64 * units.MB
MIN_PARTITIONS = 16

_SALT_BUCKETS_PER_GROUP = 4
_DATE_SPAN_DAYS = 512


class Partitioning(NamedTuple):
    """A partitioning scheme, where ``number(n)`` is a row's partition id in a table sized for about n partitions.

    Rows that must be merged together need the same id, or ids at most ``before`` lower or ``after`` higher than
    that of the incoming row. If ``known`` lists the partitions that a save writes to, the incoming rows do not need
    to be scanned to find them.
    """

    number: Callable[[int], Column]
    before: float = 0
    after: float = 0
    known: Collection[int] | None = None

    def within_reach(
        self, existing_partitions: Iterable[int], incoming_partitions: Iterable[int]
    ) -> set[int]:
        """Return the existing partitions that rows in the incoming partitions can affect."""
        sorted_incoming = sorted(incoming_partitions)

        def is_affected(partition: int) -> bool:
            index = bisect_left(sorted_incoming, partition - self.after)
            return (
                index < len(sorted_incoming)
                and sorted_incoming[index] <= partition + self.before
            )

        return set(filter(is_affected, existing_partitions))


def partition_by_group(
    group_key: Column | str, spread_by: Column | str | None = None
) -> Partitioning:
    """Hash-partition by a key such as the table path. For huge groups, ``spread_by`` adds a four-bucket salt."""
    salt_cols = (
        []
        if spread_by is None
        else [F.pmod(F.hash(spread_by), F.lit(_SALT_BUCKETS_PER_GROUP))]
    )
    return Partitioning(
        lambda num_partitions: F.pmod(
            F.xxhash64(group_key, *salt_cols), F.lit(num_partitions)
        )
    )


def partition_by_day(date: Column, before: float = 0, after: float = 0) -> Partitioning:
    """Range-partition by date, from about a month per partition in a small table to one day in a large table."""
    epoch_day = F.unix_date(date)
    return Partitioning(
        lambda num_partitions: F.floor(
            epoch_day / max(1, _DATE_SPAN_DAYS // num_partitions)
        ),
        before,
        after,
    )


def partition_by_value(column: str, affected_values: Collection[int]) -> Partitioning:
    """Use one partition per value of a low-cardinality integer column, for a save that writes ``affected_values``."""
    return Partitioning(lambda _num_partitions: F.col(column), known=affected_values)


def choose_partition_count(spark: SparkSession, table_bytes: int) -> int:
    """Choose a partition count for the table size. It grows by factors of four, so repartitioning is rare."""
    max_partition_bytes = int(
        spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
    )
    num_partitions = MIN_PARTITIONS
    while num_partitions * max_partition_bytes < table_bytes:
        num_partitions *= 4
    return num_partitions
