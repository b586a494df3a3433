"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd data sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from starforge.session import get_session
from starforge.sources.schemas import RATE_SCHEMAS, RAW_TABLES


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starforge-test-")
    session = get_session("starforge-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        # The in-memory JDBC test database logs to the scratch folder.
        "spark.driver.extraJavaOptions":
            f"-Dderby.stream.error.file={os.path.join(scratch, 'derby.log')}",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of `base_dir` as views."""
    con = duckdb.connect()
    for table in (*RAW_TABLES, *RATE_SCHEMAS):
        path = os.path.join(base_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """Comparable form of a cell: floats to 6 places, decimals as floats, no NaN."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(df) -> list[str]:
    return sorted(repr(tuple(normal(v) for v in row)) for row in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list[str]]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, sorted(repr(tuple(normal(v) for v in row)) for row in result.fetchall())
