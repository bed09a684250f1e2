"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from ledgerlens import schemas
from ledgerlens.operators.skew import SLICE_ROWS_CONF_KEY
from ledgerlens.session import build_session, settings
from tests.awkward import generate_edge_case_tables
from tests.rows import append_table_files

# Disable the optimizing JIT compiler: its overhead outweighs the gain on hundreds of tiny jobs.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

# Exercise large-table code paths on small data: split hot keys and disable partition coalescing.
SKEW_STRESS_CONF = {
    SLICE_ROWS_CONF_KEY: "4",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone to expose any dependence on the session time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def crowded_spark(spark):
    """Yield the Spark session with ``SKEW_STRESS_CONF`` applied."""
    with settings(spark, SKEW_STRESS_CONF):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the retail dataset at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create a data directory of edge-case tables, each split across multiple files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for part in range(2):
        append_table_files(
            data_dir,
            **{
                name: rows[part::2]
                for name, rows in generate_edge_case_tables(seed=1).items()
            }
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory in which every table is empty."""
    return append_table_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in schemas.TABLES}
    )
