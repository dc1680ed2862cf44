"""Spark session and data directory fixtures shared by all tests."""

import pytest

from dialmart.session import build_session
from dialmart.sources.warehouse import Table, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import WriteFailureInjector, data_dir, write_data_dir

# With only a few hundred rows, code generation and plan formatting take longer than execution.
TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "2",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session configured to expose time zone and partitioning bugs.

    The time zone has a DST transition within the test data's date range. Partition coalescing is
    disabled so that even small inputs are split across several partitions.
    """
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", TEST_SPARK_SETTINGS | settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def stops():
    injector = WriteFailureInjector()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", injector.watching(Table._write))
        yield injector


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir):
    """Provide data directories for queries without reference SQL, one large enough for training."""
    return {"sample": data_dir("sf0.01"), "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]
