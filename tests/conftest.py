from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakesounder.inventory import Inventory
from lakesounder.scaling.skew import ROWS_PER_KEY_SETTING, ROWS_PER_TASK_SETTING
from lakesounder.session import build_session
from lakesounder.sources.lake import Lake
from tests import lakes


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        # The remaining settings reduce per-job overhead, which dominates runtime on small test datasets.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale code paths on small data and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    session.conf.set(ROWS_PER_KEY_SETTING, "3")
    return session


@pytest.fixture
def small_task_spark(spark: SparkSession) -> SparkSession:
    """Return a session that targets about 100 rows per task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    session.conf.set(ROWS_PER_KEY_SETTING, "15")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_lake(spark: SparkSession, data_dir: Path) -> Lake:
    return Lake(spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="session")
def sample_lake(spark: SparkSession, data_dir: Path) -> Lake:
    return Lake(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def odd_lake(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Lake:
    return lakes.write_lake(
        spark, tmp_path_factory.mktemp("odd"), **lakes.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def strained_lake(strained_spark: SparkSession, odd_lake: Lake) -> Lake:
    return Lake(strained_spark, odd_lake.folder)


@pytest.fixture(scope="session")
def empty_lake(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Lake:
    return lakes.write_lake(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database_name() -> str:
    return f"test_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def inventory(spark: SparkSession, tmp_path: Path, database_name: str) -> Inventory:
    return Inventory(spark, str(tmp_path / "inventory"), f"{database_name}_inventory")
