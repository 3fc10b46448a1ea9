"""Merged accounts, stored clean readings, saved requests and command-line settings, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import jobs
from starmart.__main__ import main, settings
from starmart.operators.dedupe import distinct_headers
from starmart.plans import identity, metrics, tires
from starmart.sources.tables import Tables
from tests.helpers import d, m, table, ts


def test_accounts_merge_into_the_newest_known_values(spark):
    customers = table(
        spark,
        "customers",
        [
            {"customer_id": "B", "first_name": "Ann", "email": " ANN@x.org", "phone": "1 (555) 010-0001", "signup_date": d("2023-01-01")},
            {"customer_id": "A", "first_name": "Anne", "email": "ann@x.org ", "segment": "Retail", "signup_date": d("2022-01-01")},
            {"customer_id": "C", "last_name": "Lee", "phone": "5550100001", "segment": "Fleet"},
            {"customer_id": "D", "first_name": "Dan", "email": "", "phone": "123"},
        ],
    )
    orders = table(spark, "sales_orders", [{"order_id": o, "customer_id": c} for o, c in [("1", "A"), ("1", "A"), ("2", "C"), ("3", "D"), ("4", None)]])
    ids = identity.kept_ids(customers)
    assert {tuple(r) for r in ids.collect()} == {("A", "A"), ("B", "A"), ("C", "A"), ("D", "D")}
    got = {r["customer_id"]: r for r in identity.merged_customers(customers, orders, ids).collect()}
    ann = got["A"]
    assert (ann["accounts"], ann["orders"], ann["first_name"], ann["last_name"], ann["segment"]) == (3, 2, "Ann", "Lee", "Retail")
    assert ann["signup_date"] == d("2022-01-01") and ann["email"] == " ANN@x.org"
    assert (got["D"]["accounts"], got["D"]["orders"], got["D"]["email"]) == (1, 1, "")


def test_merged_accounts_cover_all_customers_and_orders(spark, data_root):
    base = f"{data_root}/sf0.01"
    t = Tables(spark, base)
    got = jobs.merge_customer_accounts(spark, base).selectExpr("sum(accounts) AS a", "sum(orders) AS o", "count(*) AS n").first()
    known = distinct_headers(t.sales_orders).join(t.customers, "customer_id", "left_semi").count()
    assert got["a"] == t.customers.count() > got["n"] and got["o"] == known


def test_cleaning_clean_readings_changes_nothing(spark):
    rows = [
        {"telemetry_id": "1", "reading_ts": ts("2024-01-01"), "road_condition": " oFF-road ", "tire_pressure_psi": m("0.00"), "tread_depth_32nds": m("9.00")},
        {"telemetry_id": "2", "road_condition": "gravel ", "tire_pressure_psi": m("30.00"), "tread_depth_32nds": m("99.99")},
        {"telemetry_id": "3", "road_condition": "Ice"},
    ]
    delivered = table(spark, "tire_telemetry", rows + rows[:1])
    clean = tires.clean_readings(delivered)
    got = {r["telemetry_id"]: (r["road_condition"], r["tire_pressure_psi"], r["tread_depth_32nds"], r["is_repaired"]) for r in clean.collect()}
    assert got == {"1": ("Off-road", None, m("9.00"), True), "2": ("gravel ", m("30.00"), None, True), "3": ("Ice", None, None, False)}
    assert tires.clean_readings(clean).where("is_repaired").isEmpty()
    aside = {r["telemetry_id"]: r["road_condition"] for r in tires.replaced_readings(delivered).collect()}
    assert aside == {"1": " oFF-road ", "2": "gravel "}


def test_requests_with_unknown_names_are_rejected(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    model = metrics.SalesModel(t.sales_order_items.join(t.sales_orders, "order_id"), t.products, t.stores)
    for request in ({"measures": ["profit"]}, {"measures": ["total_units"], "by": ["planet"]}):
        with pytest.raises(KeyError):
            metrics.answer_requests(model, [{"request": "r", **request}], d("2025-01-01"))
    with pytest.raises(ValueError):
        metrics.answer_requests(model, [{"request": "r", "measures": ["total_units"], "weeks": 3}], d("2025-01-01"))


def test_settings_follow_the_types_of_their_defaults():
    assert settings(jobs.revenue_trend, ["as_of=2024-06-30", "months=6"]) == {"as_of": dt.date(2024, 6, 30), "months": 6}
    assert settings(jobs.metric_query, ["by=", "measures=total_units,total_revenue"]) == {"by": [], "measures": ["total_units", "total_revenue"]}
    assert settings(jobs.answer_metric_requests, ['requests=[{"request": "a"}]']) == {"requests": [{"request": "a"}]}
    with pytest.raises(ValueError):
        settings(jobs.fact_sales, ["year=2024"])


def test_command_line_answers_the_last_twelve_months(spark, data_root, scratch):
    main(["revenue_trend", f"{data_root}/sf0.001", f"{scratch}/trend", "as_of=2024-06-30"])
    months = [r[0] for r in spark.read.parquet(f"{scratch}/trend").select("month").distinct().orderBy("month").collect()]
    assert len(months) == 12 and str(months[0])[:7] == "2023-07" and str(months[-1])[:7] == "2024-06"


def test_demo_orders_have_headers_with_totals(spark, data_root):
    base = f"{data_root}/sf0.001"
    lines = jobs.demo_sales_for_catalog(spark, base)
    headers = spark.table("demo_sales.sales_orders")
    assert headers.count() == 20 * Tables(spark, base).customers.count()
    assert headers.where("(status = 'Cancelled') != (total = 0)").isEmpty()
    assert headers.selectExpr("sum(subtotal)").first()[0] == lines.selectExpr("sum(line_total)").first()[0]
