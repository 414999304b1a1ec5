import os

import pytest
from pyspark.sql import SparkSession

from tests.support import odd_tables
from tests.support.results import QueryResultCache


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC zone with daylight saving to catch time zone assumptions.

    Failed tasks are retried once, as they would be on a cluster after an executor is lost.
    """
    spark_conf = {
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = (
        SparkSession.builder.master("local[*, 2]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["odd", "sample", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Cache query results, prefetching for the module's selected tests parametrized by ``name``."""
    cache = QueryResultCache(spark)
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if item.module is request.module and {"name", "data_dir"} <= params.keys():
            cache.start(
                params["name"], request.getfixturevalue(f"{params['data_dir']}_dir")
            )
    yield cache
    cache.close()
