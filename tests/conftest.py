"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from lakeshift.session import build_session

PROJECT_TABLES = (
    "circuits", "constructors", "drivers", "races", "results", "zones", "trips", "purchases",
    "preferences", "customer_orders", "shipments", "despatch_lines", "orders", "customer", "nation",
    "pit_stops", "lap_times", "qualifying",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="lakeshift-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def source_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(source_dir):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    yield con
    con.close()
