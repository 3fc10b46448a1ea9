"""The star schema: dimensions, facts and the three analysis views.

Facts are order lines joined to their headers (sales), de-duplicated tire
readings (telemetry), warranty claims and service visits.  Claims, readings
and visits carry no order id: they meet sales only through product or
customer, so every view that combines them aggregates each fact to that key
first and joins the small aggregates, never the raw facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.operators.dedupe import distinct_headers, distinct_readings
from starmart.operators.order_totals import amounts_from_subtotal
from starmart.plans.calendar import CALENDAR_END, CALENDAR_START
from starmart.sources import schemas

HEADER_FIELDS = ("customer_id", "store_id", "order_date", "status", "payment_method")


def sales_lines(sales_order_items: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Order lines that have a header, with the header's fields.

    Repeated headers count once; every status is kept (refunds are revenue).
    The header side is grouped on ``order_id``, which is also the join key,
    so its shuffle serves both the de-duplication and the join.
    """
    headers = distinct_headers(sales_orders).select("order_id", *HEADER_FIELDS)
    return sales_order_items.join(headers, "order_id", "inner")


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def dim_date(calendar: DataFrame) -> DataFrame:
    return calendar.select(*schemas.CALENDAR.fieldNames())


def dim_product(products: DataFrame) -> DataFrame:
    return products.select(*schemas.PRODUCTS.fieldNames())


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select(*schemas.CUSTOMERS.fieldNames())


def dim_store(stores: DataFrame) -> DataFrame:
    return stores.select(*schemas.STORES.fieldNames())


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------

FACT_SALES_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "store_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
    "line_total",
    "order_total",
    "status",
    "payment_method",
)


def fact_sales(sales_order_items: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """One row per order line with a header, carrying the header fields and the order total.

    All lines of an order share its header, so the order total is a sum over
    the order's joined lines.  They already lie together on ``order_id``, the
    join key, so the window needs no further shuffle and the lines are read once.
    """
    subtotal = F.sum("line_total").over(Window.partitionBy("order_id"))
    lines = sales_lines(sales_order_items, sales_orders).withColumn("_subtotal", subtotal)
    total = amounts_from_subtotal(F.col("_subtotal"))["total"]
    return lines.withColumn("order_total", total).select(*FACT_SALES_COLUMNS)


FACT_TELEMETRY_COLUMNS = (
    "telemetry_id",
    "customer_id",
    "product_id",
    "reading_ts",
    "reading_date",
    "miles",
    "avg_speed_mph",
    "ambient_temp_f",
    "road_condition",
    "tread_depth_32nds",
    "tire_pressure_psi",
    "location",
)


def fact_telemetry(tire_telemetry: DataFrame) -> DataFrame:
    """One row per distinct reading with its calendar date; values are kept as delivered."""
    return distinct_readings(tire_telemetry.drop("ingest_ts")).withColumn(
        "reading_date", F.col("reading_ts").cast("date")
    ).select(*FACT_TELEMETRY_COLUMNS)


def fact_warranty_claim(warranty_claims: DataFrame) -> DataFrame:
    return warranty_claims.select(*schemas.WARRANTY_CLAIMS.fieldNames())


def fact_service(service_events: DataFrame) -> DataFrame:
    return service_events.select(*schemas.SERVICE_EVENTS.fieldNames())


# ---------------------------------------------------------------------------
# Analysis views
# ---------------------------------------------------------------------------


def monthly_sales_by_category(
    lines: DataFrame,
    products: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Revenue per year, month and category for sales whose product and date have dimension rows.

    Sales dated outside ``[start, end]`` or of unknown products drop out;
    a NULL category is its own group.  Revenue is rounded to cents.
    """
    dated = lines.where(exprs.within_dates("order_date", start, end))
    known = dated.join(products.select("product_id", "category"), "product_id", "inner")
    return (
        known.groupBy(
            F.year("order_date").cast("int").alias("year"),
            F.month("order_date").cast("int").alias("month"),
            "category",
        )
        .agg(F.round(F.sum("line_total"), 2).alias("sales_revenue"))
    )


def claim_rates(products: DataFrame, lines: DataFrame, warranty_claims: DataFrame) -> DataFrame:
    """Claims per hundred distinct orders for every catalog product, with ``product_id``.

    Each fact is reduced to one row per product before the joins.  The rate
    is 0 for a product without orders, NULL for one with orders and no
    claims, and otherwise rounded to two places, halves away from zero.
    """
    orders = lines.groupBy("product_id").agg(F.countDistinct("order_id").alias("orders"))
    claims = (
        warranty_claims.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("claim_count"))
    )
    joined = (
        products.select("product_id", "model_name", "category")
        .join(claims, "product_id", "left")
        .join(orders, "product_id", "left")
    )
    claim_count = F.coalesce(F.col("claim_count"), F.lit(0)).cast("long")
    n_orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    rate = (
        F.when(n_orders == 0, F.lit(0).cast("decimal(12,2)"))
        .when(claim_count == 0, F.lit(None).cast("decimal(12,2)"))
        .otherwise(exprs.percent_round(claim_count, n_orders))
    )
    return joined.select(
        "product_id",
        "model_name",
        "category",
        claim_count.alias("claim_count"),
        n_orders.alias("orders"),
        rate.alias("claim_rate_pct"),
    )


def claim_rate_by_model(products: DataFrame, lines: DataFrame, warranty_claims: DataFrame) -> DataFrame:
    """Claim rate for every catalog product, labelled by model name and category."""
    return claim_rates(products, lines, warranty_claims).drop("product_id")


def tread_wear_trend(tire_telemetry: DataFrame, products: DataFrame) -> DataFrame:
    """Unweighted mean tread depth per model, category and month of reading, for known products."""
    readings = distinct_readings(tire_telemetry, "product_id", "reading_ts", "tread_depth_32nds")
    known = readings.join(products.select("product_id", "model_name", "category"), "product_id", "inner")
    return known.groupBy(
        "model_name", "category", exprs.month_start_ntz("reading_ts").alias("month")
    ).agg(F.avg(F.col("tread_depth_32nds").cast("double")).alias("avg_tread_depth_32nds"))
