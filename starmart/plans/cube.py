"""The sales cube: four measures for every drill-down by time, product and store, kept as small tables.

Distinct orders do not add up over products, as one order may hold several.
They do once each order is counted in one place per product level: on its
first model within a category, and on its first category.  An order has one date and one store, so with these
three counts everything in the table of parts is a plain sum, and
any drill-down is answered exactly without going back to the sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.sources.store import replace_table

PATHS = {
    "time": ("order_year", "order_month"),
    "product": ("product_category", "product_model"),
    "store": ("store_region", "store_state"),
}
DIMENSIONS = tuple(name for path in PATHS.values() for name in path)
_ORDERS = ("orders", "category_orders", "model_orders")  # counted once per order, per category of it, per model of it


def cube_parts(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sums of the sales lines by month, model and state, from which the whole cube adds up.

    The lines already lie together by order after the join to their headers, so
    telling an order's first line per level takes a sort within partitions and no shuffle.
    """
    model = products.select("product_id", F.col("category").alias("product_category"), F.col("model_name").alias("product_model"))
    store = stores.select("store_id", F.col("region").alias("store_region"), F.col("state").alias("store_state"))
    rows = lines.join(model, "product_id", "left").join(store, "store_id", "left")
    order = Window.partitionBy("order_id").orderBy("product_category", "product_model")
    same = lambda column: F.lag(column).over(order).eqNullSafe(F.col(column))
    marked = rows.select(
        "line_total",
        "quantity",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        *DIMENSIONS[2:],
        (F.row_number().over(order) == 1).alias("_first"),
        same("product_category").alias("_same_category"),
        same("product_model").alias("_same_model"),
    )
    new_category = F.col("_first") | ~F.col("_same_category")
    return marked.groupBy(*DIMENSIONS).agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_if("_first").alias(_ORDERS[0]),
        F.count_if(new_category).alias(_ORDERS[1]),
        F.count_if(new_category | ~F.col("_same_model")).alias(_ORDERS[2]),
    )


def drill_downs(parts: DataFrame) -> DataFrame:
    """All 27 drill-downs: each path not taken, taken to its first column, or to both; columns not taken are NULL."""
    rollups = ", ".join(f"ROLLUP({', '.join(path)})" for path in PATHS.values())
    depths = [f"int(2 - grouping({a}) - grouping({b})) AS {name}_depth" for name, (a, b) in PATHS.items()]
    sums = ["sum(revenue) AS revenue", "sum(units) AS units", *[f"sum({n}) AS {n}" for n in _ORDERS]]
    summed = parts.sparkSession.sql(
        f"SELECT {', '.join([*depths, *DIMENSIONS, *sums])} FROM {{parts}} GROUP BY {rollups}", parts=parts
    )
    orders = F.when(F.col("product_depth") == 0, F.col(_ORDERS[0])).when(F.col("product_depth") == 1, F.col(_ORDERS[1])).otherwise(F.col(_ORDERS[2]))
    return summed.select(
        *[f"{name}_depth" for name in PATHS],
        *DIMENSIONS,
        F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.col("units").alias("total_units"),
        orders.alias("distinct_orders"),
        F.try_divide(F.col("revenue").cast("double"), orders).alias("average_order_value"),
    ).where("distinct_orders > 0")


def refresh_cube(spark: SparkSession, lines: DataFrame, products: DataFrame, stores: DataFrame, since: dt.date = dt.date.min) -> DataFrame:
    """Bring the stored cube, ``sales.cube``, up to date and return it.

    Give the earliest order date among new or changed orders as ``since``: only sales lines from
    that month on, and undated ones, are read again.  The other months' parts are taken from ``sales.cube_parts``.
    Products and stores are expected to keep their descriptions; otherwise compute everything.
    """
    if since != dt.date.min:
        first = since.replace(day=1)
        kept = spark.table("sales.cube_parts").where((F.col("order_year") * 12 + F.col("order_month")) < first.year * 12 + first.month)
        lines = lines.where((F.col("order_date") >= exprs.date_literal(first)) | F.col("order_date").isNull())
        parts = kept.unionByName(cube_parts(lines, products, stores))
    else:
        parts = cube_parts(lines, products, stores)
    return replace_table(spark, "sales.cube", drill_downs(replace_table(spark, "sales.cube_parts", parts)))
