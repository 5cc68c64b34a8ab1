import pytest

from tests.helpers import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    ):
        yield
