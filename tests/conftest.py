"""Shared fixtures: one local Spark session, DuckDB over the same tables,
and result comparison that ignores row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    from stratus.session import build_session
    session = build_session("stratus-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def duck_for(tables_dir: str):
    """A DuckDB connection with every table of ``tables_dir`` as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", "")
    return ("s", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows, limit: int = 5):
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:limit]
        only_b = [r for r in b if r not in a][:limit]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} reference rows\n"
                             f"only in spark: {only_a}\nonly in reference: {only_b}")
