"""Stored results that are refreshed for new rows only equal a full computation.

The tests split the test data set's own rows into earlier and later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans import cube, star, usage
from starmart.sources.tables import Tables
from tests.oracle import compare


def test_sales_cube_after_new_orders(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    since = dt.date(2024, 10, 17)
    lines = lambda orders: star.sales_lines(t.sales_order_items, orders)
    cube.refresh_cube(spark, lines(t.sales_orders.where(F.col("order_date") < since)), t.products, t.stores)
    parts = spark.table("sales.cube_parts")
    refreshed = cube.refresh_cube(spark, lines(t.sales_orders), t.products, t.stores, since)
    full = cube.drill_downs(cube.cube_parts(lines(t.sales_orders), t.products, t.stores))
    assert parts.count() < spark.table("sales.cube_parts").count()
    assert not compare(refreshed.columns, refreshed.collect(), full.columns, full.collect())


def test_trailing_usage_after_new_readings(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    since = dt.date(2024, 9, 3)
    usage.refresh_trailing_usage(spark, t.tire_telemetry.where(F.col("reading_ts") < since), t.products)
    refreshed = usage.refresh_trailing_usage(spark, t.tire_telemetry, t.products, since)
    full = usage.trailing_usage(t.tire_telemetry, t.products)
    assert not compare(refreshed.columns, refreshed.collect(), full.columns, full.collect())


def test_refresh_reads_only_readings_within_reach(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    plan = usage.trailing_usage(t.tire_telemetry, t.products, dt.date(2024, 10, 1))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(reading_ts,2024-07-03" in plan
