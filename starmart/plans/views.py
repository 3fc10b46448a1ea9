"""The star schema as SQL views that always show the extracts as they are now.

A view made from a DataFrame keeps the list of files it was made with.  These
are defined in SQL over the extracts' paths, so every query against them
lists the files again and sees rows that landed since.  They hold the same
rows as the functions of ``starmart.plans.star``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.order_totals import DISCOUNT_RATE, SHIPPING, TAX_RATE
from starmart.plans.calendar import CALENDAR_END, CALENDAR_START, build_calendar
from starmart.plans.star import FACT_SALES_COLUMNS, FACT_TELEMETRY_COLUMNS
from starmart.sources.tables import extract_sql

# View name -> the extracts it reads, and its query over them and over earlier views.
VIEWS: dict[str, tuple[tuple[str, ...], str]] = {
    "dim_product": (("products",), "SELECT * FROM products"),
    "dim_customer": (("customers",), "SELECT * FROM customers"),
    "dim_store": (("stores",), "SELECT * FROM stores"),
    "fact_sales": (
        ("sales_orders", "sales_order_items"),
        f"""
        SELECT {", ".join(FACT_SALES_COLUMNS)} FROM (
          SELECT *, CAST(round((subtotal - round(subtotal * {DISCOUNT_RATE}, 2)) * {1 + TAX_RATE} + {SHIPPING}, 2) AS DECIMAL(12, 2)) AS order_total
          FROM (
            SELECT *, sum(line_total) OVER (PARTITION BY order_id) AS subtotal
            FROM sales_order_items JOIN (SELECT DISTINCT * FROM sales_orders) USING (order_id)))
        """,
    ),
    "fact_telemetry": (
        ("tire_telemetry",),
        f"SELECT DISTINCT {', '.join(FACT_TELEMETRY_COLUMNS)} FROM (SELECT *, CAST(reading_ts AS DATE) AS reading_date FROM tire_telemetry)",
    ),
    "fact_warranty_claim": (("warranty_claims",), "SELECT * FROM warranty_claims"),
    "fact_service": (("service_events",), "SELECT * FROM service_events"),
    "v_monthly_sales_by_category": (
        (),
        """
        SELECT year(order_date) AS year, month(order_date) AS month, category, round(sum(line_total), 2) AS sales_revenue
        FROM fact_sales JOIN dim_product USING (product_id)
        WHERE order_date BETWEEN DATE '{start}' AND DATE '{end}'
        GROUP BY ALL
        """,
    ),
    # claims per hundred orders, rounded to two places in whole numbers
    "v_claim_rate_by_model": (
        (),
        """
        SELECT model_name, category, coalesce(claims, 0) AS claim_count, coalesce(sold, 0) AS orders,
          CAST(CASE WHEN sold IS NULL THEN 0 WHEN claims > 0 THEN CAST((20000 * claims + sold) DIV (2 * sold) AS DECIMAL(14, 0)) / 100 END
            AS DECIMAL(12, 2)) AS claim_rate_pct
        FROM dim_product
        LEFT JOIN (SELECT product_id, count(*) AS claims FROM fact_warranty_claim GROUP BY product_id) USING (product_id)
        LEFT JOIN (SELECT product_id, count(DISTINCT order_id) AS sold FROM fact_sales GROUP BY product_id) USING (product_id)
        """,
    ),
    "v_tread_wear_trend": (
        (),
        """
        SELECT model_name, category, CAST(trunc(reading_date, 'month') AS TIMESTAMP_NTZ) AS month,
          avg(CAST(tread_depth_32nds AS DOUBLE)) AS avg_tread_depth_32nds
        FROM fact_telemetry JOIN dim_product USING (product_id)
        GROUP BY ALL
        """,
    ),
}


def publish_star_views(
    spark: SparkSession, base_dir: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Register the star schema under fixed SQL names and report each view's row count: ``view_name, rows``."""
    build_calendar(spark, start, end).createOrReplaceTempView("dim_date")
    for name, (extracts, query) in VIEWS.items():
        sources = ", ".join(f"{e} AS ({extract_sql(spark, f'{base_dir}/{e}.parquet', e)})" for e in extracts)
        with_sources = f"WITH {sources} {query}" if extracts else query.format(start=start, end=end)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {with_sources}")
    found = None
    for name in ("dim_date", *VIEWS):
        rows = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        found = rows if found is None else found.unionByName(rows)
    return found
