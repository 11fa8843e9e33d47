"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.  The series chunk size is set very small so
every chunk-boundary path of the skew-safe operators runs on small inputs.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from spanwatch.session import build_session

TABLES = [
    "bridge_registry",
    "telemetry",
    "gnss_positions",
    "insar_series",
    "sensor_readings",
    "radar_frames",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(name: str) -> str:
    """Folder of a table set: sf0.001, sf0.01, sf0.1, or odd (the dirty copy next to them)."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "8g",
        "spanwatch.series.chunkRows": "37",
        "spanwatch.series.bucketSeconds": "3600",
    }
    session = build_session("local[4]", "spanwatch-tests", **conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="spanwatch-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="spanwatch-out-")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
