"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB check.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from orchard.session import build_session

TABLES = ("goods_sales", "shop_orders", "rate_ticks", "coin_changes", "app_event_lines", "goods_types")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="orchard-tests-")
    session = build_session(
        master="local[8]",
        app_name="orchard-tests",
        shuffle_partitions=8,
        conf={
            "spark.driver.memory": "8g",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="orchard-run-")


def duck_for(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``tables``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def differences(df: DataFrame, sql: str, tables: str, limit: int = 5) -> tuple[int, int, list, list]:
    """Compare a Spark result with a DuckDB statement as multisets of rows.

    Spark writes its rows to Parquet; DuckDB reads them and runs ``EXCEPT ALL``
    in both directions. Returns (row count in Spark, row count in DuckDB,
    sample rows only Spark has, sample rows only DuckDB has).
    """
    out = os.path.join(tempfile.mkdtemp(prefix="orchard-cmp-"), "result")
    df.write.parquet(out)
    con = duck_for(tables)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    con.execute(f"CREATE VIEW got AS SELECT {cols} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TABLE want AS SELECT {cols} FROM ({sql})")
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    only_got = con.execute(f"SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT {limit}").fetchall()
    only_want = con.execute(f"SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT {limit}").fetchall()
    return n_got, n_want, only_got, only_want


def assert_same_rows(df: DataFrame, sql: str, tables: str) -> int:
    n_got, n_want, only_got, only_want = differences(df, sql, tables)
    assert not only_got and not only_want and n_got == n_want, (
        f"spark rows {n_got}, duckdb rows {n_want}\nonly spark: {only_got}\nonly duckdb: {only_want}"
    )
    return n_got
