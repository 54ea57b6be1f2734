"""Temporary staging of corpus-sized intermediate tables on shared storage."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lakesounder.scaling.scratch import scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Scratch directory for an operator's intermediate results, deleted when the ``with`` block exits.

    Inside the block, Spark also deletes each step's shuffle files as soon as the step is written, rather than waiting
    for garbage collection. Peak shuffle disk usage is then that of the largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, "work")

    def __enter__(self) -> Self:
        self._setting_before = self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, self._setting_before)
        self._folder.remove()

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating lineage so executor loss does not rerun earlier steps."""
        staging_uri = self._folder.new_folder("step").uri
        df.write.parquet(staging_uri)
        return self._spark.read.schema(df.schema).parquet(staging_uri)
