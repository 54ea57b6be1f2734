"""Materialize intermediate results on shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakesounder.sources.storage import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# File names are mostly hexadecimal IDs, which Snappy, Spark's default codec, cannot compress.
PARQUET_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder if the setting is missing. On a cluster that would scatter the
    files over the machines' own disks, so there it is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lakesounder-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a new scratch directory on shared storage, without creating it."""
    return ManagedFolder(spark, shared_folder(spark), purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed only once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_totals(
    df: DataFrame, *measures: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and sum each of ``measures`` in the same pass, avoiding a second job."""
    observation = Observation()
    sums = (F.sum(expr).alias(f"sum_{i}") for i, expr in enumerate(measures))
    materialized_df = materialize(df.observe(observation, *sums))
    return materialized_df, [
        observation.get.get(f"sum_{i}") or 0 for i in range(len(measures))
    ]


def stage(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet. Costs more than ``materialize``, but allows column pruning and predicate pushdown."""
    staging_dir = scratch_folder(df.sparkSession, "staged")
    df.write.parquet(staging_dir.uri, compression=PARQUET_CODEC)
    staging_dir.remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir.uri)
