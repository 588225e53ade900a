"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the sample scales (``sf0.001``, ``sf0.01``, ``sf0.1``) comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest

from pricetide.schemas import TABLE_SCHEMAS
from pricetide.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricetide-test-")
    session = build_session(
        "local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables_dir):
    import duckdb
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="pricetide-run-")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def assert_same_rows(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;"
        f" e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
