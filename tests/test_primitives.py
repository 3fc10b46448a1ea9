"""Column helpers agree with DuckDB on the real tables, row by row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.sources.tables import Tables
from tests.oracle import compare, duckdb_rows

CASES = {
    "calendar_parts": (
        "sales_orders",
        lambda df: df.select(
            "order_id",
            "order_date",
            exprs.iso_day_of_week("order_date").alias("dow"),
            exprs.day_name("order_date").alias("day_name"),
            exprs.month_name("order_date").alias("month_name"),
            F.quarter("order_date").alias("quarter"),
            exprs.month_start("order_date").alias("month_start"),
            exprs.is_weekend("order_date").alias("weekend"),
            exprs.in_date_range("order_date", dt.date(2022, 1, 1), dt.date(2025, 1, 1)).alias("in_calendar"),
            exprs.year_range("order_date", 2024).alias("in_2024"),
        ).distinct(),
        """SELECT DISTINCT order_id, order_date, isodow(order_date), strftime(order_date, '%a'), strftime(order_date, '%b'),
                  quarter(order_date), CAST(date_trunc('month', order_date) AS DATE), isodow(order_date) IN (6, 7),
                  coalesce(order_date BETWEEN DATE '2022-01-01' AND DATE '2025-01-01', false),
                  order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01'
           FROM sales_orders""",
    ),
    "timestamps": (
        "tire_telemetry",
        lambda df: df.select(
            "telemetry_id",
            exprs.month_start_ntz("reading_ts").alias("m"),
            exprs.hour_start_ntz("reading_ts").alias("h"),
            exprs.days_since("reading_ts", dt.datetime(2022, 1, 1)).alias("days"),
            F.col("reading_ts").cast("date").alias("d"),
        ).distinct(),
        """SELECT DISTINCT telemetry_id, CAST(date_trunc('month', reading_ts) AS TIMESTAMP), date_trunc('hour', reading_ts),
                  epoch_us(reading_ts - TIMESTAMP '2022-01-01 00:00:00') / 86400000000.0, CAST(reading_ts AS DATE)
           FROM tire_telemetry""",
    ),
    "money_rounding": (
        "sales_order_items",
        lambda df: df.select(
            "order_item_id",
            exprs.money_round(F.col("line_total") * F.lit(0.05).cast("decimal(3,2)")).alias("discount"),
            exprs.percent_round(F.col("quantity").cast("long"), F.lit(7).cast("long")).alias("pct"),
        ),
        """SELECT order_item_id, round(line_total * 0.05, 2), CAST(((20000 * quantity + 7) // 14) * 0.01 AS DECIMAL(12,2))
           FROM sales_order_items""",
    ),
    "ids": (
        "sales_order_items",
        lambda df: df.select(
            "order_item_id", exprs.padded_id("Q", F.col("quantity"), 3).alias("id"), exprs.padded_number(F.col("quantity") * 12345, 4).alias("wide")
        ),
        """SELECT order_item_id, 'Q-' || printf('%03d', quantity), printf('%04d', quantity * 12345) FROM sales_order_items""",
    ),
    "array_range": (
        "sales_order_items",
        lambda df: df.select(
            "order_item_id",
            F.explode(F.when(F.col("quantity") > 0, F.sequence(F.lit(0), F.col("quantity") - 1))).alias("r"),
        ),
        """SELECT order_item_id, r FROM sales_order_items, range(0, quantity) t(r) WHERE quantity > 0""",
    ),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_helper_matches_duckdb(spark, data_root, case):
    table, build, sql = CASES[case]
    base = f"{data_root}/odd"
    df = build(Tables(spark, base)[table])
    names, rows = duckdb_rows(base, sql)
    problems = compare(df.columns, df.collect(), df.columns, rows)
    assert not problems, "\n".join(problems)
    assert len(rows) > 0
