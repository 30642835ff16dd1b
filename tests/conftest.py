"""Shared fixtures for the Spark session and test input directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from strongroom.retail.model import RETAIL
from strongroom.session import ROWS_PER_TASK, configure, settings
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.loader import Vault
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce planning and codegen overhead, which dominates the runtime on small tables.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.checkpoint.dir", str(spark_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(spark_dir / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def vault(warehouse: Warehouse) -> Vault:
    return Vault(warehouse, RETAIL)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows-per-task limit so that small inputs trigger hot key splitting."""
    with settings(spark, {ROWS_PER_TASK: "4"}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), seed=1, keep_rows=False)
