from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import LARGE_INPUT_CONF, settings
from txlake.session import build_session
from txlake.workspace import Destination

_JVM_OPTIONS = (
    # Test jobs are too short for optimizing JIT compilation to pay off.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    # Without its native library, Hadoop spawns a process for every local file it creates.
    "-Djdk.lang.Process.launchMechanism="
    + ("VFORK" if sys.platform == "linux" else "POSIX_SPAWN"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving; results must not depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        local_cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/Mexico_City",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the path to source tables that are large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Return the path to the smallest source tables with nulls, duplicates, hot keys and malformed values added."""
    data_dir = tmp_path_factory.mktemp("odd-tables")
    odd_rows.build(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def into(spark, tmp_path) -> Destination:
    return Destination(str(tmp_path / "output"), Destination.scratch(spark).schema)
