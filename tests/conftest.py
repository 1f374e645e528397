"""Shared fixtures for the Spark session and test data folders."""

import os
from functools import partial
from pathlib import Path

import pytest

from tallyhouse.session import create_session
from tallyhouse.sources.tables import SCHEMAS
from tests import odd_tables, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST exposes results that incorrectly depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # On a local filesystem, the default manager spawns several processes per file rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return support.write_data_folder(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return support.write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return partial(support.build_frame, spark)


@pytest.fixture
def table(spark):
    """Build an input table from the given column values, filling the remaining columns with nulls."""
    return partial(support.build_table, spark)


@pytest.fixture
def as_if_large(spark):
    """Make Spark plan queries as if the tables were too large to broadcast or fit in one task."""
    with support.overridden(spark, support.LARGE_DATA_CONF):
        yield
