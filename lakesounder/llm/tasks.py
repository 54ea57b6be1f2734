"""Helpers for running this package's Python code on executors, one Arrow batch at a time."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesounder.llm.kernels.arrays import split_text_batches
from lakesounder.llm.worker import tidy_memory
from lakesounder.scaling.scratch import scratch_folder

Batches = Iterable[pa.RecordBatch]
BatchResults = Iterator[Mapping[str, Any]]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_applications_with_package: set[str] = set()


def map_batches(
    rows: DataFrame, func: Callable[..., BatchResults], schema: str, **kwargs: Any
) -> DataFrame:
    """Run ``func(batches, **kwargs)`` on each partition. It must yield mappings of ``schema`` column names to values."""
    _ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @functools.wraps(func, assigned=["__name__"])
    def process_partition(batches):
        with tidy_memory():
            for columns in func(batches, **kwargs):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which maps an array of non-null texts to one ``return_type`` value per text."""
    _ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with tidy_memory():
            for texts in batches:
                slices = split_text_batches([pa.record_batch({"text": texts})])
                yield pa.concat_arrays(
                    [pa.array(func(batch["text"])) for batch in slices]
                )

    # Spark may push a deterministic UDF below the shuffle meant to distribute its work, or evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    # A package imported from an archive has already been shipped with the application.
    if sc.applicationId in _applications_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    scratch_dir = scratch_folder(spark, _PACKAGE_DIR.name)
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.create_with_bytes(buffer.getvalue())
    scratch_dir.remove_at_exit()
    sc.addPyFile(zip_path.qualified())
    _applications_with_package.add(sc.applicationId)
