import os
from pathlib import Path

import pytest

from tallyhouse.operators.joins import HOT_KEY_ROWS_SETTING
from tallyhouse.session import build_session
from tests import awkward_data
from tests.support import ALL_RAW_TABLES, session_settings, write_raw_table


@pytest.fixture(scope="session")
def spark():
    """Session in a time zone with past midnight DST transitions, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    for table in ALL_RAW_TABLES:
        write_raw_table(directory, table, awkward_data.rows_of(table))
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in ALL_RAW_TABLES:
        write_raw_table(directory, table, [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small tables: disable auto-broadcast and salt hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_SETTING: "20",
    }
    with session_settings(spark, settings):
        yield
