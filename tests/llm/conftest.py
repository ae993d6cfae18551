import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="package")
def session(spark) -> SparkSession:
    """Return a session with two shuffle partitions and tiny Arrow batches, so small data crosses both boundaries."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "2")
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    test_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    return test_session
