"""Physical plans: no Python on the query path, date filters reach the scan, no needless work."""

from __future__ import annotations

import inspect
import re

import pytest

from starmart import jobs
from starmart.operators.dedupe import distinct_readings
from starmart.plans import star, tires
from starmart.sources.tables import Tables

STATEFUL = {
    "load_core_tables",
    "finalize_order_headers",
    "quarantine_orphans",
    "customer_identity_groups",
    "claim_risk_model",
    "wear_clusters",
    "load_analysis_tables",
}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "starmart.jobs" and not name.startswith("_") and name not in STATEFUL
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_on_the_query_path(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize(
    "name", ["monthly_revenue_for_year", "metrics_by_alias_2024", "metric_query", "top_stores_per_region", "revenue_trend"]
)
def test_order_date_filter_reaches_the_header_scan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    scans = re.findall(r"FileScan parquet [^\n]*sales_orders\.parquet[^\n]*", plan)
    assert scans and all("GreaterThanOrEqual(order_date" in s for s in scans), scans


def test_reading_window_reaches_the_scan(spark, data_root):
    readings = spark.read.parquet(f"{data_root}/sf0.001/tire_telemetry.parquet")
    recent = distinct_readings(readings, "product_id", "reading_ts").where("reading_ts > TIMESTAMP_NTZ '2024-10-01 00:00:00'")
    assert "GreaterThan(reading_ts" in _plan(recent)


def test_reading_fact_is_distinct_by_hashing(spark, data_root):
    assert "SortAggregate" not in _plan(jobs.fact_telemetry(spark, f"{data_root}/sf0.001"))


def test_readings_are_only_held_after_the_shuffle(spark, data_root):
    readings = Tables(spark, f"{data_root}/sf0.001").tire_telemetry
    for plan in (_plan(tires.clean_readings(readings)), _plan(star.fact_telemetry(readings))):
        below = plan.partition("Exchange hashpartitioning(telemetry_id")[2]
        assert "FileScan" in below and "Aggregate" not in below


@pytest.mark.parametrize("name", ["service_before_claim", "claim_training_table"])
def test_rows_added_per_claim_are_not_broadcast(spark, data_root, name):
    lines = [re.match(r"([\s:|+*-]*)(.*)", x).groups() for x in _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001")).splitlines()]
    at = next(k for k, (_, node) in enumerate(lines) if re.search("Generate explode", node))
    depth, above = len(lines[at][0]), []
    for indent, node in reversed(lines[:at]):
        if len(indent) < depth:
            depth = len(indent)
            above.append(node)
    join = next(k for k, node in enumerate(above) if "Join" in node)
    assert "SortMergeJoin" in above[join] and not any("BroadcastExchange" in node for node in above[:join])


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.metrics_by_category(spark, f"{data_root}/sf0.001"))
    header_scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*sales_orders\.parquet", plan).group(1)
    assert "payment_method" not in header_scan and "customer_id" not in header_scan


def test_orphan_audit_reads_each_table_once_a_side(spark, data_root):
    plan = _plan(jobs.orphan_audit(spark, f"{data_root}/sf0.001"))
    # five tables with references and four that are referred to
    assert plan.count("FileScan parquet") == 9


def test_saved_requests_read_the_sales_lines_once(spark, data_root):
    plan = _plan(jobs.answer_metric_requests(spark, f"{data_root}/sf0.001"))
    assert plan.count("sales_order_items.parquet") == 1
