"""Shared fixtures: one local Spark session and the test tables' folder."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from migaudit.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets (``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="migaudit-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch, "spark.sql.warehouse.dir": f"{scratch}/wh"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool) or v is None or isinstance(v, (str, datetime, date)):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    got = rows_of(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
