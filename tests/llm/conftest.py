import pytest

from tests.helpers import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Force multiple shuffle partitions even for tiny tables, to exercise cross-partition logic."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def corpus(data_root):
    return str(data_root / "sf0.001")
