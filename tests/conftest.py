"""Shared fixtures: one local Spark session per test run and DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
import uuid

import duckdb
import pytest

from sparkwright.session import NAMESPACE_KEY, local_session, use_checkpoint_dir

RAW_TABLES = [
    "card_lines", "bank_lines", "sms_lines", "car_lines", "mpg_lines", "flower_lines",
    "staff_json", "departments", "feed_lines", "ratings", "rating_requests",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="sparkwright-tests")
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir(session, tempfile.mkdtemp(prefix="sparkwright-tests-"))
    # Each test session writes below its own folder of the shared location.
    session.conf.set(NAMESPACE_KEY, f"tests-{uuid.uuid4().hex[:12]}")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _naive_utc(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, con, sql, ordered=False, rel=1e-6):
    """Spark result equals the SQL result (as bags, or in order), floats within ``rel``."""
    got = [tuple(_naive_utc(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_naive_utc(x) for x in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in r)
    if not ordered:
        got = sorted(got, key=lambda r: repr(key(r)))
        want = sorted(want, key=lambda r: repr(key(r)))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                elif math.isnan(a) or math.isnan(float(b)):
                    assert math.isnan(a) and math.isnan(float(b)), (g, w)
                else:
                    assert math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                if hasattr(b, "tolist"):
                    b = b.tolist()
                if isinstance(a, list):
                    b = list(b) if b is not None else b
                assert a == b, (g, w)
