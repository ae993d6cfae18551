from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardloom.operators.joins import SKEWED_KEY_SETTING
from cardloom.operators.scans import HOT_GROUP_SETTING
from cardloom.operators.set_tiles import BLOCK_SETTING
from cardloom.session import build_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_log_dir):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"SparkListener{event}"
            for event in (
                "TaskStart",
                "TaskEnd",
                "StageSubmitted",
                "StageCompleted",
                "JobStart",
            )
        )
        + ",org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def skewed_spark(spark) -> SparkSession:
    """Return a session with thresholds low enough for small test data to exercise every skew-handling path."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "6")
    session.conf.set(SKEWED_KEY_SETTING, "3")
    session.conf.set(BLOCK_SETTING, "8")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "skewed_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
