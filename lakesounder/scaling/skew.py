"""Limit task size by detecting and salting hot keys, and by scaling the partition count with the row count."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakesounder.functions.columns import ColumnLike
from lakesounder.scaling.scratch import materialize_with_totals

ROWS_PER_KEY_SETTING = "spark.lakesounder.maxRowsPerKey"
DEFAULT_ROWS_PER_KEY = 50_000

ROWS_PER_TASK_SETTING = "spark.lakesounder.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 300_000

SALT_COUNT = "_slices"
SALTED_KEY = "_piece"

# Salted keys are assigned to tasks by hash. Using several per task limits the impact of an uneven assignment.
_SALTS_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def max_salt_count(spark: SparkSession) -> int:
    """Return the maximum useful number of salts for a key."""
    return _SALTS_PER_TASK * get_shuffle_partitions(spark)


def max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))


def counted(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that returns its row count once an action has consumed all rows."""
    observation = Observation()
    return (
        rows.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get.get("rows") or 0,
    )


def row_count(rows: DataFrame) -> int:
    """Count rows in one job, instead of the two that ``DataFrame.count`` takes."""
    observed_df, get_count = counted(rows.select())
    observed_df.write.format("noop").mode("append").save()
    return get_count()


def num_partitions_for(spark: SparkSession, num_rows: int | None) -> int | None:
    """Return a partition count that bounds rows per task. None lets Spark choose if ``num_rows`` is small or unknown."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if num_rows is None or num_rows <= rows_per_task:
        return None
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(num_rows / (rows_per_task * cores)) * cores


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to bound the rows per task, given at most ``max_rows`` rows.

    A later aggregation or window on these keys, or a superset of them, then needs no shuffle of its own. By default it
    would first hold a whole input split in memory, which gains nothing for high-cardinality keys, and then size its
    tasks by compressed bytes.
    """
    num_partitions = num_partitions_for(rows.sparkSession, max_rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def repartition_with_salt(
    rows: DataFrame, group_key: ColumnLike, salt_by: ColumnLike, max_rows: int
) -> DataFrame:
    """Apply ``repartition_by_row_count`` on a new ``SALTED_KEY`` column, which identifies a small group or salt bucket.

    Rows with the same ``group_key`` and ``salt_by`` share a salted key. A group's rows compress and aggregate well when
    co-located; if they were distributed individually, the bytes per row would grow with the number of partitions.
    """
    keyed_df = rows.withColumn(SALTED_KEY, F.xxhash64(group_key))
    salt = F.xxhash64(salt_by)
    if num_partitions := num_partitions_for(rows.sparkSession, max_rows):
        keyed_df = HotKeys(keyed_df, [SALTED_KEY], num_partitions).with_slices(keyed_df)
        salt = F.pmod(salt, SALT_COUNT)
    return repartition_by_row_count(
        keyed_df.withColumn(SALTED_KEY, F.xxhash64(SALTED_KEY, salt)).drop(SALT_COUNT),
        [SALTED_KEY],
        max_rows,
    )


class HotKeys:
    """The keys of a DataFrame that have more than ``max_rows_per_key`` rows. Falsy if there are none.

    Only the ``max_salt_count`` most frequent keys are kept, which makes them safe to broadcast. Any other key has less
    than a quarter of the average rows per task and needs no salting. Pass ``num_partitions`` if it exceeds the default.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], num_partitions: int = 0
    ) -> None:
        spark = rows.sparkSession
        rows_per_key = max_rows_per_key(spark)
        max_salts = max(max_salt_count(spark), _SALTS_PER_TASK * num_partitions)
        # Structs with null fields compare equal, so skew on a null key is detected too.
        self._key = F.struct(*columns)
        num_salts = F.least(
            F.ceil(F.col("_rows") / rows_per_key), F.lit(max_salts)
        ).cast("int")
        counts_df = rows.groupBy(*columns).agg(F.count("*").alias("_rows"))
        top_keys_df = (
            counts_df.filter(F.col("_rows") > rows_per_key)
            .orderBy(F.desc("_rows"))
            .limit(max_salts)
        )
        hot_keys_df = top_keys_df.select(
            self._key.alias("_key"), num_salts.alias(SALT_COUNT)
        )
        materialized_df, (num_salts,) = materialize_with_totals(
            hot_keys_df, F.col(SALT_COUNT)
        )
        self.slices = min(num_salts, max_salts)
        self._keys = F.broadcast(materialized_df) if num_salts else None

    def __bool__(self) -> bool:
        return self._keys is not None

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COUNT``: the number of salts for the row's key, or 1 if the key is not hot."""
        if self._keys is None:
            return rows.withColumn(SALT_COUNT, F.lit(1))
        return (
            rows.join(self._keys, self._key == F.col("_key"), "left")
            .drop("_key")
            .fillna({SALT_COUNT: 1})
        )
