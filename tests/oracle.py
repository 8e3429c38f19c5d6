"""DuckDB reference runs and result comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "platforms",
    "products",
    "selector_rules",
    "insight_templates",
    "addresses",
    "observations",
    "snapshots",
    "offer_texts",
    "raw_records",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duckdb_result(sql: str, data_dir: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None):
    columns = list(columns or df.columns)
    return _sorted([tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()])


def expected_rows(res: Result, columns):
    idx = [res.columns.index(c) for c in columns]
    return _sorted([tuple(_norm(r[i]) for i in idx) for r in res.rows])


def assert_same_rows(spark_df, expected: Result, columns=None) -> None:
    columns = list(columns or spark_df.columns)
    a = spark_rows(spark_df, columns)
    b = expected_rows(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
