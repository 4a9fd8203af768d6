"""Helpers to compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "card_transactions", "transaction_frames", "alert_messages", "merchant_hour_partials",
    "archive_rows", "api_requests", "gauge_samples", "schema_registry",
]


def data_dir(scale: str) -> str:
    """Folder of one data scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    num = (int, float)
    if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and not math.isnan(v):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                     rel: float = 1e-9) -> None:
    """Compare two results as multisets of rows; columns must match by name and order."""
    acols, arows = actual
    ecols, erows = expected
    assert list(acols) == list(ecols), (acols, ecols)
    a = sorted((tuple(_norm(v) for v in r) for r in arows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in erows), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"
