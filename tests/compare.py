"""Order-insensitive comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "sales_transactions", "sales_records", "sales_json_messages", "sensor_telemetry", "sensor_readings",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool) or v is None:
        return ("v", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, (bytes, bytearray)):
        return ("bytes", bytes(v).hex())
    return ("v", str(v))


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, kind, ""))
        elif isinstance(v, float):
            out.append((1, kind, -1e308 if math.isnan(v) else round(v, 6)))
        else:
            out.append((1, kind, v))
    return tuple((a, b, str(c) if not isinstance(c, float) else c) for a, b, c in out)


def _close(a, b) -> bool:
    if a == b:
        return True
    (ka, va), (kb, vb) = a, b
    if ka == kb == "num" and va is not None and vb is not None:
        if math.isnan(va) and math.isnan(vb):
            return True
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9)
    return False


def rows_match(spark_rows, duck_rows) -> tuple[bool, str]:
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs: spark {a} vs sql {b}"
    return True, ""


def compare(df, sql: str, data_dir: str) -> tuple[bool, str]:
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    return rows_match(got, expected)
