"""Run a query's reference SQL in DuckDB over the same Parquet files and compare results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

import starmart

TABLES = (
    "products",
    "stores",
    "customers",
    "sales_orders",
    "sales_order_items",
    "tire_telemetry",
    "warranty_claims",
    "service_events",
    "tire_mounts",
)


def sql_files() -> dict[str, Path]:
    """Reference SQL shipped beside the library code, by query name."""
    root = Path(starmart.__file__).parent
    return {p.stem: p for p in sorted(root.rglob("*.sql"))}


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        elif isinstance(v, Decimal):
            key.append((1, f"{float(v):.6e}"))
        else:
            key.append((1, str(v)))
    return key


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_names, spark_rows, ref_names, ref_rows) -> list[str]:
    """Differences between two results compared as multisets; empty when they agree."""
    problems = []
    if list(spark_names) != list(ref_names):
        problems.append(f"columns differ: {list(spark_names)} vs {list(ref_names)}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if not all(_equal(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark {a}\n  ref   {b}")
            if len(problems) > 5:
                break
    return problems
