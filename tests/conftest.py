"""Shared fixtures: one local Spark session, the table folders and DuckDB views over them.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("player", "game", "game_event", "landing_line")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cardroom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck(sf001)


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def assert_same(df, con, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset of rows, with the same column names."""
    cols, want = sql_rows(con, sql)
    got = rows_of(df)
    assert df.columns == cols
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def _executed(df) -> list:
    """The steps of the plan that df ran."""
    found, left = [], [df._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        name = node.getClass().getSimpleName()
        found.append((name, node))
        if name == "AdaptiveSparkPlanExec":
            left.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            left.append(node.plan())
        left += [node.children().apply(i) for i in range(node.children().size())]
    return found


def most_joined_rows(df) -> int:
    """Runs df and says how many rows its largest join made."""
    df.collect()
    return max([0, *(node.metrics().apply("numOutputRows").value() for name, node in _executed(df) if "Join" in name)])


def shuffled_rows(df) -> int:
    """Runs df and says how many rows its last plan wrote for shuffles."""
    df.collect()
    return sum(node.metrics().apply("shuffleRecordsWritten").value() for name, node in _executed(df) if name == "ShuffleExchangeExec")
