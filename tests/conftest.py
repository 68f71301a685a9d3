"""Shared fixtures: one local Spark session, the test data folders, and a
comparer of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from gradewise.session import build_session

TABLES = ["organizations", "users", "students", "roster_batches", "roster_rows", "predictions",
          "record_requests", "request_decisions", "invites", "signup_claims",
          "org_withdraw_requests"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gradewise-test-")
    session = build_session("local[8]", app_name="gradewise-tests", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_models(spark, small_dir) -> None:
    """Published models for the smallest tables."""
    from gradewise.plans.models import train_outcome_models
    train_outcome_models(spark, small_dir)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in row) for row in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def duck_raw(data_dir: str, sql: str) -> list[tuple]:
    """Rows of a DuckDB query over the Parquet tables of ``data_dir``, unchanged."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    return rows_of(duck_raw(data_dir, sql))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def assert_same(df, data_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != SQL {w}"
