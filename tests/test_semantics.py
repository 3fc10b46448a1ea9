"""Edge cases on small tables built in the test: order money, claim rates, metrics and analyses."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.operators.order_totals import finalize_order_headers, order_totals
from starmart.plans import analyses, metrics, reports, star
from starmart.sources.tables import Tables
from tests.helpers import d, m, table


def _items(spark, rows):
    return table(spark, "sales_order_items", rows)


def test_order_totals_round_discount_before_tax(spark):
    items = _items(
        spark,
        [
            {"order_item_id": "I1", "order_id": "A", "line_total": m("600.00")},
            {"order_item_id": "I2", "order_id": "A", "line_total": m("400.00")},
            {"order_item_id": "I3", "order_id": "B", "line_total": m("90.00")},
            {"order_item_id": "I4", "order_id": "C", "line_total": None},
            {"order_item_id": "I5", "order_id": None, "line_total": m("5.00")},
        ],
    )
    got = {r["order_id"]: tuple(r)[1:] for r in order_totals(items).collect()}
    assert got["A"] == (m("1000.00"), m("50.00"), m("66.50"), m("9.99"), m("1026.49"))
    assert got["B"] == (m("90.00"), m("4.50"), m("5.99"), m("9.99"), m("101.48"))
    assert got["C"] == (None, None, None, m("9.99"), None)
    assert set(got) == {"A", "B", "C"}


def test_finalize_keeps_zero_for_headers_without_lines(spark):
    orders = table(
        spark,
        "sales_orders",
        [
            {"order_id": "A", "status": "Completed", "order_date": d("2024-01-01")},
            {"order_id": "A", "status": "Completed", "order_date": d("2024-01-01")},
            {"order_id": "Z", "status": "Cancelled", "order_date": d("2024-01-02")},
        ],
    )
    items = _items(
        spark,
        [
            {"order_item_id": "I1", "order_id": "A", "line_total": m("90.00")},
            {"order_item_id": "I9", "order_id": "GHOST", "line_total": m("1.00")},
        ],
    )
    got = {r["order_id"]: r for r in finalize_order_headers(orders, items).collect()}
    assert set(got) == {"A", "Z"}
    assert got["A"]["total"] == m("101.48") and got["A"]["status"] == "Completed"
    assert [got["Z"][c] for c in ("subtotal", "discount", "tax", "shipping", "total")] == [m("0.00")] * 5


def _sales(spark):
    # Made-up orders, lines, products and stores for the test.
    orders = table(
        spark,
        "sales_orders",
        [
            {"order_id": "O1", "store_id": "S1", "order_date": d("2024-03-05"), "status": "Completed"},
            {"order_id": "O2", "store_id": "S1", "order_date": d("2024-03-06"), "status": "Refunded"},
            {"order_id": "O3", "store_id": None, "order_date": d("2021-06-01"), "status": "Completed"},
        ],
    )
    items = _items(
        spark,
        [
            {"order_item_id": "L1", "order_id": "O1", "product_id": "P1", "quantity": 1, "line_total": m("100.00")},
            {"order_item_id": "L2", "order_id": "O1", "product_id": "P2", "quantity": 2, "line_total": m("50.00")},
            {"order_item_id": "L3", "order_id": "O2", "product_id": "P1", "quantity": 1, "line_total": m("30.00")},
            {"order_item_id": "L4", "order_id": "O3", "product_id": "PX", "quantity": 1, "line_total": m("7.00")},
        ],
    )
    products = table(
        spark,
        "products",
        [
            {"product_id": "P1", "model_name": "M", "category": "Winter"},
            {"product_id": "P2", "model_name": "M", "category": "Performance"},
            {"product_id": "P3", "model_name": "N", "category": None},
        ],
    )
    stores = table(spark, "stores", [{"store_id": "S1", "region": "West", "store_type": "Dealer"}])
    return orders, items, products, stores


def test_claim_rate_cases(spark):
    orders, items, products, _ = _sales(spark)
    claims = table(
        spark,
        "warranty_claims",
        [
            {"claim_id": "C1", "product_id": "P1"},
            {"claim_id": "C2", "product_id": "P3"},
            {"claim_id": "C3", "product_id": None},
        ],
    )
    lines = star.sales_lines(items, orders)
    got = {r["product_id"]: (r["claim_count"], r["orders"], r["claim_rate_pct"]) for r in star.claim_rates(products, lines, claims).collect()}
    assert got == {"P1": (1, 2, m("50.00")), "P2": (0, 1, None), "P3": (1, 0, m("0.00"))}


def test_metrics_are_exact_at_every_grain(spark):
    orders, items, products, stores = _sales(spark)
    model = metrics.SalesModel(star.sales_lines(items, orders), products, stores)
    total = metrics.metric_query(model).first()
    assert (total["sales_revenue"], total["quantity_sold"], total["orders_count"]) == (m("187.00"), 5, 3)
    by_cat = {r["category"]: r for r in metrics.metric_query(model, by=["category"]).collect()}
    assert by_cat["Winter"]["orders_count"] == 2 and by_cat["Performance"]["orders_count"] == 1
    assert by_cat["Performance"]["avg_order_value"] == 50.0 and by_cat[None]["sales_revenue"] == m("7.00")
    assert sum(r["sales_revenue"] for r in by_cat.values()) == total["sales_revenue"]
    by_year = {r["year"]: r["sales_revenue"] for r in metrics.metric_query(model, by=["year"]).collect()}
    assert by_year == {2024: m("180.00"), None: m("7.00")}
    empty = metrics.metric_query(model, where={"status": "Nope"}).collect()
    assert len(empty) == 1 and empty[0]["orders_count"] == 0 and empty[0]["avg_order_value"] is None


def test_metric_query_adds_only_needed_joins(spark):
    orders, items, products, stores = _sales(spark)
    model = metrics.SalesModel(star.sales_lines(items, orders), products, stores)
    plan = metrics.metric_query(model, by=["payment_method"])._jdf.queryExecution().optimizedPlan().toString()
    assert "model_name" not in plan and "region" not in plan


def test_monthly_view_drops_unknown_products_and_dates(spark):
    orders, items, products, _ = _sales(spark)
    rows = star.monthly_sales_by_category(star.sales_lines(items, orders), products).collect()
    assert sorted((r["category"], r["sales_revenue"]) for r in rows) == [
        ("Performance", m("50.00")),
        ("Winter", m("130.00")),
    ]


def test_abnormal_wear_flags_the_fast_model(spark):
    products = table(spark, "products", [{"product_id": f"P{i}", "model_name": f"M{i}", "category": "A"} for i in range(10)])
    rows = []
    as_of = dt.datetime(2025, 1, 1)
    for i in range(10):
        rate = Decimal("0.10") if i == 0 else Decimal("0.01")
        for day in range(1, 60, 7):
            rows.append(
                {
                    "telemetry_id": f"T{i}-{day}",
                    "product_id": f"P{i}",
                    "reading_ts": as_of - dt.timedelta(days=day),
                    "tread_depth_32nds": Decimal("10.00") - rate * (60 - day),
                }
            )
    telemetry = table(spark, "tire_telemetry", rows)
    got = {r["model_name"]: r for r in analyses.abnormal_wear(telemetry, products, as_of).collect()}
    assert [k for k, r in got.items() if r["is_abnormal"]] == ["M0"]
    assert math.isclose(got["M0"]["z_score"], 9 / math.sqrt(10), rel_tol=1e-9)
    assert math.isclose(got["M0"]["wear_rate"], 3.0, rel_tol=1e-9)


def test_correlations_are_safe(spark):
    products = table(spark, "products", [{"product_id": f"P{i}", "msrp": m("100.00")} for i in range(4)])
    orders = table(spark, "sales_orders", [{"order_id": f"O{i}"} for i in range(4)])
    items = _items(spark, [{"order_item_id": f"L{i}", "order_id": f"O{i}", "product_id": f"P{i}"} for i in range(4)])
    claims = table(spark, "warranty_claims", [{"claim_id": f"C{i}-{k}", "product_id": f"P{i}"} for i in range(4) for k in range(3 - i)])
    readings = table(
        spark,
        "tire_telemetry",
        [{"telemetry_id": f"T{i}", "product_id": f"P{i}", "tire_pressure_psi": Decimal(30 + i), "miles": 5} for i in range(4)],
    )
    service = table(spark, "service_events", [])
    lines = star.sales_lines(items, orders)
    row = analyses.pressure_vs_claims(products, lines, claims, readings).first()
    assert row["products"] == 4 and math.isclose(row["pearson_r"], -1.0) and math.isclose(row["slope"], -100.0)
    factors = {r["factor"]: r for r in analyses.claim_factors(products, lines, claims, readings, service).collect()}
    assert len(factors) == 7
    assert factors["msrp"]["pearson_r"] is None and factors["miles"]["pearson_r"] is None
    assert factors["service_count"]["products"] == 4
    assert math.isclose(factors["tire_pressure_psi"]["pearson_r"], -1.0)


def test_exact_ratio_rounding(spark):
    df = spark.createDataFrame(
        [(1, 8), (1, 3), (2, 3), (1, 400), (3, 800), (0, 5), (5, 0), (-1, 8)], "n long, d long"
    )
    got = [r[0] for r in df.select(exprs.percent_round("n", "d")).collect()]
    assert got == [m("12.50"), m("33.33"), m("66.67"), m("0.25"), m("0.38"), m("0.00"), None, m("-12.50")]
    money = spark.createDataFrame([(m("0.01"), m("0.08"))], "a decimal(22,2), b decimal(22,2)")
    assert money.select(exprs.percent_round("a", "b", unit_scale=2)).first()[0] == m("12.50")


def test_metric_query_rejects_unknown_names_and_takes_predicates(spark):
    
    orders, items, products, stores = _sales(spark)
    model = metrics.SalesModel(star.sales_lines(items, orders), products, stores)
    with pytest.raises(KeyError):
        metrics.metric_query(model, measures=["margin"])
    with pytest.raises(KeyError):
        metrics.metric_query(model, by=["colour"])
    rows = metrics.metric_query(
        model, measures=["total_revenue"], by=["store_region"], where={"order_date": lambda c: c >= d("2024-03-06")}
    ).collect()
    assert [(r["store_region"], r["total_revenue"]) for r in rows] == [("West", m("30.00"))]


def test_constant_pressure_has_no_correlation(spark):
    """Every reading is 33.30 psi (made up), in groups of different size."""
    from starmart.functions import exprs

    rows = [(f"P{p}", m("33.30"), float(p)) for p in range(1, 9) for _ in range(3 * p + 1)]
    means = spark.createDataFrame(rows, "product string, psi decimal(6,2), rate double").groupBy("product").agg(
        exprs.exact_mean("psi").alias("psi"), F.max("rate").alias("rate")
    )
    row = means.agg(exprs.safe_corr("psi", "rate").alias("r"), exprs.safe_slope("rate", "psi").alias("b")).first()
    assert row["r"] is None and row["b"] is None


def test_year_without_sales_has_a_total_row(spark, data_root):
    from starmart.plans import analyses, star
    from starmart.sources.tables import Tables

    t = Tables(spark, f"{data_root}/sf0.001")
    rows = analyses.revenue_contribution(star.sales_lines(t.sales_order_items, t.sales_orders), t.stores, 1990).collect()
    assert [(r["level"], r["sales_revenue"]) for r in rows] == [("total", 0)]


def test_visits_are_counted_over_exactly_the_days_before_a_claim(spark):
    days = [d("2024-01-01") + dt.timedelta(days=k) for k in range(70)]
    pair = {"customer_id": "C", "product_id": "P"}
    claims = table(spark, "warranty_claims", [{"claim_id": f"{k:02}", "claim_date": day, **pair} for k, day in enumerate(days)])
    visits = table(spark, "service_events", [{"service_id": f"{k:02}", "service_date": day, **pair} for k, day in enumerate(days[:-1])])
    found = sorted(reports.service_before_claim(claims, visits, 30).collect())
    assert [r["prior_visits"] for r in found] == [min(k + 1, 31) for k in range(69)] + [30]
    assert [r["last_visit_date"] for r in found] == [*days[:-1], days[-2]]
