"""The business questions as named analyses over the star schema.

Each answers one question an analyst asks of the retail data: revenue by
month, trend, contribution, claim rates, tread wear, and what correlates with
warranty claims.  Facts are reduced to small per-key aggregates before they
are combined, and global statistics enter as scalar subqueries, so no step
gathers a fact into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.sources.store import ensure_checkpoint_dir
from starmart.operators.dedupe import distinct_readings
from starmart.plans import star
from starmart.plans.calendar import CALENDAR_END, CALENDAR_START


def monthly_revenue_for_year(
    lines: DataFrame,
    products: DataFrame,
    year: int,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Monthly revenue by category for one calendar year (the monthly view, filtered by a date range)."""
    in_year = lines.where(exprs.year_range("order_date", year))
    return star.monthly_sales_by_category(in_year, products, start, end)


def _add_months(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def revenue_trend(lines: DataFrame, products: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Monthly revenue per category over the ``months`` calendar months ending with ``as_of``'s month.

    Every (month, category) of the grid appears, 0.00 when empty; categories
    are those of the catalog, NULL included.  ``prev_revenue`` is the prior
    month of the grid and ``change_pct`` the month-on-month change.
    """
    last = dt.date(as_of.year, as_of.month, 1)
    first = _add_months(last, -(months - 1))
    stop = _add_months(last, 1)
    window_lines = lines.where(
        (F.col("order_date") >= exprs.date_literal(first)) & (F.col("order_date") < exprs.date_literal(stop))
    )
    revenue = (
        window_lines.join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy(exprs.month_start("order_date").alias("month"), "category")
        .agg(F.sum("line_total").alias("sales_revenue"))
    )
    grid = products.select("category").distinct().select(
        F.explode(
            F.sequence(exprs.date_literal(first), exprs.date_literal(last), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
        "category",
    )
    joined = grid.join(
        revenue,
        (grid["month"] == revenue["month"]) & grid["category"].eqNullSafe(revenue["category"]),
        "left",
    ).select(
        grid["month"],
        grid["category"],
        F.coalesce(revenue["sales_revenue"], F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias(
            "sales_revenue"
        ),
    )
    w = Window.partitionBy("category").orderBy("month")
    prev = F.lag("sales_revenue").over(w)
    return joined.select(
        "month",
        "category",
        "sales_revenue",
        prev.alias("prev_revenue"),
    ).withColumn("change_pct", exprs.safe_pct_change("sales_revenue", "prev_revenue"))


def top_claim_rates(products: DataFrame, lines: DataFrame, warranty_claims: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest claim rate; NULL rates last, ties by product id.

    Sort plus limit plans as a single top-k (``TakeOrderedAndProject``); the
    position is numbered over those ``k`` rows only.
    """
    rates = star.claim_rates(products, lines, warranty_claims)
    order = [F.col("claim_rate_pct").desc_nulls_last(), F.col("product_id").asc()]
    top = rates.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "product_id",
        "model_name",
        "category",
        "claim_count",
        "orders",
        "claim_rate_pct",
    )


def _known_readings(tire_telemetry: DataFrame, products: DataFrame) -> DataFrame:
    return distinct_readings(tire_telemetry, "product_id", "reading_ts", "tread_depth_32nds").join(
        products.select("product_id", "model_name", "category"), "product_id", "inner"
    )


def abnormal_wear(
    tire_telemetry: DataFrame,
    products: DataFrame,
    as_of: dt.datetime,
    days: int = 90,
    z: float = 2.0,
) -> DataFrame:
    """Tread lost per 30 days per model over ``(as_of - days, as_of]``, flagged by z-score across models.

    The wear rate is the least-squares slope of tread on time in fractional
    days, times -30.  The per-model rates are checkpointed to the shared
    folder, so the mean and sample deviation over models (scalar subqueries)
    read that small table instead of re-running the readings pipeline.
    """
    ensure_checkpoint_dir(tire_telemetry.sparkSession)
    lo = as_of - dt.timedelta(days=days)
    kept = _known_readings(
        tire_telemetry.where(
            (F.col("reading_ts") > exprs.ntz_literal(lo)) & (F.col("reading_ts") <= exprs.ntz_literal(as_of))
        ),
        products,
    ).where(F.col("tread_depth_32nds").isNotNull())
    t = exprs.days_since("reading_ts", lo)
    per_model = (
        kept.groupBy("model_name", "category")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            (F.lit(-30.0) * F.regr_slope(F.col("tread_depth_32nds").cast("double"), t)).alias("wear_rate"),
        )
        .checkpoint()
    )
    stats = per_model.agg(F.avg("wear_rate").alias("m"), F.stddev_samp("wear_rate").alias("s"))
    with_stats = per_model.select(
        "*", stats.select("m").scalar().alias("_m"), stats.select("s").scalar().alias("_s")
    )
    z_score = F.when(
        F.col("wear_rate").isNotNull() & F.col("_s").isNotNull() & (F.col("_s") != 0),
        (F.col("wear_rate") - F.col("_m")) / F.col("_s"),
    )
    return with_stats.select(
        "model_name",
        "category",
        "readings",
        "wear_rate",
        z_score.alias("z_score"),
    ).withColumn("is_abnormal", F.coalesce(F.col("z_score") > F.lit(z), F.lit(False)))


def seasonal_wear(tire_telemetry: DataFrame, products: DataFrame) -> DataFrame:
    """Mean tread per model and month of year, and its ratio to the model's reading-weighted mean."""
    kept = _known_readings(tire_telemetry, products).where(F.col("tread_depth_32nds").isNotNull())
    monthly = kept.groupBy("model_name", "category", F.month("reading_ts").cast("int").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("tread_depth_32nds").cast("double")).alias("_sum"),
    )
    w = Window.partitionBy("model_name", "category")
    overall = F.sum("_sum").over(w) / F.sum("readings").over(w)
    return monthly.select(
        "model_name",
        "category",
        "month_of_year",
        "readings",
        (F.col("_sum") / F.col("readings")).alias("avg_tread"),
        F.try_divide(F.col("_sum") / F.col("readings"), overall).alias("seasonal_index"),
    )


def revenue_contribution(lines: DataFrame, stores: DataFrame, year: int) -> DataFrame:
    """Revenue, share and rank of each region in a year's total, and of each store within its region.

    Lines are summed per store first; the roll-up over (region, store) then
    runs on one row per store, and its few rows are checkpointed so the
    year's total is read from them rather than recomputed.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    per_store = (
        lines.where(exprs.year_range("order_date", year))
        .groupBy("store_id")
        .agg(F.sum("line_total").alias("_revenue"))
        .checkpoint()
    )
    with_region = per_store.join(stores.select("store_id", "region"), "store_id", "left")
    rolled = with_region.rollup("region", "store_id").agg(
        F.sum("_revenue").alias("_revenue"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "region").otherwise("store")
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(22,2)")
    rows = rolled.select(
        level.alias("level"), "region", "store_id", revenue.alias("sales_revenue")
    ).where((F.col("level") == "region") | (F.col("level") == "store") & F.col("store_id").isNotNull())
    # a global sum has a row even for a year without sales
    none = F.lit(None).cast("string")
    year_total = F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(22,2)").alias("sales_revenue")
    rows = rows.unionByName(
        per_store.agg(year_total).select(F.lit("total").alias("level"), none.alias("region"), none.alias("store_id"), "sales_revenue")
    )
    rows = rows.checkpoint()
    total = rows.where(F.col("level") == "total").select("sales_revenue").scalar()
    region_revenue = F.sum(F.when(F.col("level") == "region", F.col("sales_revenue"))).over(
        Window.partitionBy("region")
    )
    denominator = (
        F.when(F.col("level") == "total", F.col("sales_revenue"))
        .when(F.col("level") == "region", total)
        .otherwise(region_revenue)
    )
    rank_window = Window.partitionBy("level", F.when(F.col("level") == "store", F.col("region"))).orderBy(
        F.col("sales_revenue").desc()
    )
    ranked = rows.select(
        "level",
        "region",
        "store_id",
        "sales_revenue",
        denominator.alias("_denominator"),
        F.rank().over(rank_window).cast("int").alias("rank"),
    )
    return ranked.select(
        "level",
        "region",
        "store_id",
        "sales_revenue",
        exprs.percent_round("sales_revenue", "_denominator", unit_scale=2).alias("share_pct"),
        "rank",
    )


def _product_rates(lines: DataFrame, warranty_claims: DataFrame, products: DataFrame) -> DataFrame:
    """Unrounded claims per hundred orders for catalog products with at least one sales line."""
    orders = lines.groupBy("product_id").agg(F.countDistinct("order_id").alias("orders"))
    claims = warranty_claims.groupBy("product_id").agg(F.count(F.lit(1)).alias("claims"))
    return (
        products.select("product_id", "msrp")
        .join(orders, "product_id", "inner")
        .join(claims, "product_id", "left")
        .select(
            "product_id",
            "msrp",
            (F.lit(100.0) * F.coalesce(F.col("claims"), F.lit(0)) / F.col("orders")).alias("rate"),
        )
    )


def pressure_vs_claims(
    products: DataFrame, lines: DataFrame, warranty_claims: DataFrame, tire_telemetry: DataFrame
) -> DataFrame:
    """Correlation across products of mean tire pressure with claim rate, and the fitted slope.

    Products take part with at least one sales line and one pressure reading.
    The correlation is NULL, never an error, for fewer than two products or a
    constant side.
    """
    pressure = (
        distinct_readings(tire_telemetry, "product_id", "tire_pressure_psi")
        .where(F.col("tire_pressure_psi").isNotNull())
        .groupBy("product_id")
        .agg(exprs.exact_mean("tire_pressure_psi").alias("pressure"))
    )
    joined = _product_rates(lines, warranty_claims, products).join(pressure, "product_id", "inner")
    return joined.agg(
        F.count(F.lit(1)).alias("products"),
        exprs.safe_corr("pressure", "rate").alias("pearson_r"),
        exprs.safe_slope("rate", "pressure").alias("slope"),
    )


CLAIM_FACTORS = (
    "tire_pressure_psi",
    "tread_depth_32nds",
    "avg_speed_mph",
    "ambient_temp_f",
    "miles",
    "service_count",
    "msrp",
)


def claim_factors(
    products: DataFrame,
    lines: DataFrame,
    warranty_claims: DataFrame,
    tire_telemetry: DataFrame,
    service_events: DataFrame,
) -> DataFrame:
    """Correlation of each product's claim rate with seven candidate factors, one row per factor.

    One feature row per product; all seven correlations come out of a single
    global aggregate, which always yields a row, and are then unpivoted.
    """
    sensor = ("tire_pressure_psi", "tread_depth_32nds", "avg_speed_mph", "ambient_temp_f", "miles")
    readings = distinct_readings(tire_telemetry, "product_id", *sensor).groupBy("product_id").agg(
        *[exprs.exact_mean(c).alias(c) for c in sensor]
    )
    visits = service_events.groupBy("product_id").agg(F.count(F.lit(1)).alias("service_count"))
    features = (
        _product_rates(lines, warranty_claims, products)
        .join(readings, "product_id", "left")
        .join(visits, "product_id", "left")
        .withColumn("service_count", F.coalesce(F.col("service_count"), F.lit(0)).cast("double"))
        .withColumn("msrp", F.col("msrp").cast("double"))
    )
    aggs = []
    for f in CLAIM_FACTORS:
        aggs.append(F.count(F.col(f)).alias(f"{f}__n"))
        aggs.append(exprs.safe_corr(f, "rate").alias(f"{f}__r"))
    one_row = features.agg(*aggs)
    stacked = ", ".join(f"'{f}', `{f}__n`, `{f}__r`" for f in CLAIM_FACTORS)
    return one_row.selectExpr(f"stack({len(CLAIM_FACTORS)}, {stacked}) as (factor, products, pearson_r)")
