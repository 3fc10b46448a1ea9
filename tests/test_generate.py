"""Demonstration data generators: counts, distributions and first rows at the default sizes."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.sources import generate as g


def _h(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:15], 16)


def test_span_handles_leap_day():
    assert g.demo_span(dt.date(2025, 1, 1)) == (dt.date(2022, 1, 1), 1096)
    assert g.demo_span(dt.date(2024, 2, 29))[0] == dt.date(2021, 2, 28)


def test_products(spark):
    df = g.gen_products(spark)
    rows = df.orderBy("product_id").collect()
    assert len(rows) == 40
    assert tuple(rows[0]) == (
        "PRD-0001", "SKU-00001", "Model 001", "Performance", "201/36R16", "V", Decimal("141.00"), dt.date(2022, 1, 2)
    )
    assert {r["category"]: r["count"] for r in df.groupBy("category").count().collect()} == {
        c: 10 for c in g.CATEGORIES
    }
    assert {r["count"] for r in df.groupBy("speed_rating").count().collect()} == {8}


def test_customers(spark):
    df = g.gen_customers(spark)
    first = df.orderBy("customer_id").first()
    assert tuple(first) == (
        "CUST-000001", "First1", "Last1", "cust-000001@example.com", "555-1001", "Bronze", "Fleet", "10001", "TX",
        "US", dt.date(2024, 12, 31),
    )
    tiers = {r["loyalty_tier"]: r["count"] for r in df.groupBy("loyalty_tier").count().collect()}
    assert tiers == {"Gold": 600, "Silver": 800, "Bronze": 1600}


def test_stores(spark):
    df = g.gen_stores(spark)
    assert tuple(df.orderBy("store_id").first()) == (
        "STR-0001", "Store 1", "Dealer", "Midwest", "IL", "US", dt.date(2020, 1, 2)
    )
    assert {r["count"] for r in df.groupBy("store_type").count().collect()} == {40}
    assert {r["count"] for r in df.groupBy("region").count().collect()} == {24}
    assert {r["count"] for r in df.groupBy("state").count().collect()} == {15}


def test_ids_are_never_truncated(spark):
    df = g.gen_stores(spark, rows=12345)
    assert df.where(F.col("store_id") == "STR-12345").count() == 1


def test_orders_and_lines(spark):
    orders = g.gen_orders(spark)
    status = {r["status"]: r["count"] for r in orders.groupBy("status").count().collect()}
    assert status == {"Completed": 58261, "Cancelled": 1121, "Refunded": 618}
    assert orders.where(F.col("n") == 5141).first()["status"] == "Refunded"
    first = g.order_headers(orders).orderBy("order_id").first()
    assert (first["order_id"], first["customer_id"], first["store_id"], first["order_date"]) == (
        "ORD-00000001", "CUST-000002", "STR-0002", dt.date(2022, 1, 2)
    )
    assert (first["payment_method"], first["status"], first["total"]) == ("ACH", "Completed", Decimal("0.00"))

    items = g.gen_order_items(orders)
    stats = items.agg(F.count(F.lit(1)), F.countDistinct("order_id"), F.countDistinct("order_item_id")).first()
    assert tuple(stats) == (206075, 58879, 206075)
    head = items.where(F.col("order_id") == "ORD-00000001").orderBy("order_item_id").collect()
    assert [r["order_item_id"] for r in head] == ["ITM-0000000001", "ITM-0000000002"]
    o = "ORD-00000001"
    assert head[0]["product_id"] == f"PRD-{1 + _h(o + '-0') % 40:04d}"
    assert head[1]["quantity"] == 1 + _h(o + "-q-1") % 4
    assert head[0]["unit_price"] == Decimal(80 + _h(o + "-p-0") % 180)
    assert head[0]["line_total"] == head[0]["quantity"] * head[0]["unit_price"]
    assert items.where(F.col("order_item_id") == "ITM-0000206075").count() == 1


def test_telemetry(spark):
    df = g.gen_telemetry(g.gen_customers(spark), g.gen_products(spark))
    assert df.count() == 200000
    first = df.orderBy("telemetry_id").first()
    assert tuple(first) == (
        "TEL-000000001", "CUST-000002", "PRD-0002", dt.datetime(2022, 1, 1, 1, 0), 11, Decimal("16.00"),
        Decimal("-9.00"), "Wet", Decimal("11.80"), Decimal("33.30"), "front_right",
    )
    per_product = df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("tread_depth_32nds").alias("t"), F.countDistinct("tire_pressure_psi").alias("p")
    )
    assert {tuple(r[1:]) for r in per_product.collect()} == {(5000, 1, 1)}


def test_service_and_claims(spark):
    customers, products = g.gen_customers(spark), g.gen_products(spark)
    svc = g.gen_service_events(customers, products, g.gen_stores(spark))
    assert tuple(svc.orderBy("service_id").first()) == (
        "SVC-00000001", "CUST-000002", "PRD-0002", dt.date(2022, 1, 2), "Balance", "STR-0002", None
    )
    assert {r["count"] for r in svc.groupBy("service_type").count().collect()} == {5000}
    claims = g.gen_warranty_claims(customers, products)
    assert tuple(claims.orderBy("claim_id").first()) == (
        "CLM-00000001", "CUST-000002", "PRD-0002", dt.date(2022, 1, 2), "Puncture", "Denied", Decimal("51.00")
    )
    res = {r["resolution"]: r["count"] for r in claims.groupBy("resolution").count().collect()}
    assert res == {"Approved": 1600, "Denied": 1600, "Partial credit": 800}
    paid = claims.agg(
        F.count_if(F.col("reimbursed_amount") == 0), F.count_if(F.pmod(F.col("reimbursed_amount") * 2, 2) == 1)
    ).first()
    assert paid[0] == 571
    assert {r["count"] for r in claims.groupBy("product_id").count().collect()} == {100}



def test_build_demo_dataset(spark, scratch):
    given = g.gen_customers(spark), g.gen_stores(spark), g.gen_products(spark)
    counts = {r["table_name"]: r["rows"] for r in g.build_demo_dataset(*given).collect()}
    assert counts == {
        "calendar": 1097, "customers": 3000, "products": 40, "sales_order_items": 206075, "sales_orders": 60000,
        "service_events": 20000, "stores": 120, "tire_telemetry": 200000, "warranty_claims": 4000,
    }
    lines = g.gen_order_items(g.gen_orders(spark))
    stored = spark.table("demo.sales_order_items")
    assert stored.exceptAll(lines).isEmpty()
    again = {r["table_name"]: r["rows"] for r in g.build_demo_dataset(*given).collect()}
    assert again == counts
    assert stored.exceptAll(spark.table("demo.sales_order_items")).isEmpty()


def test_given_tables_may_be_tiny_or_empty(spark):
    customers, products, stores = g.gen_customers(spark, rows=1), g.gen_products(spark, rows=1), g.gen_stores(spark, rows=2)
    assert [r[0] for r in g.gen_telemetry(customers, products).orderBy("telemetry_id").select("telemetry_id").collect()] == [
        f"TEL-{n:09d}" for n in range(1, 67)
    ]
    assert g.gen_service_events(customers, products, stores).count() == 6
    assert g.gen_warranty_claims(customers, products).count() == 1
    assert g.gen_telemetry(customers.limit(0), products).isEmpty()
    assert g.gen_telemetry(customers, products.limit(0)).isEmpty()
    assert g.gen_service_events(customers, products, stores.limit(0)).isEmpty()
