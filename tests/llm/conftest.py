import pytest

from tests.support.build import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three partitions instead of eight for the same coverage with less Python task overhead."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    with settings(spark, overrides):
        yield
