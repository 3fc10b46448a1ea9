"""Sales, store, customer, claim and service reports.

Where a report counts orders per customer or per customer attribute, lines
are first rolled up to one row per order (they are already partitioned by
``order_id`` after the header join, so this costs no shuffle); every later
step then counts plain rows instead of distinct order ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.sources.store import ensure_checkpoint_dir
from starmart.operators.dedupe import distinct_headers

MONEY_SUM = "decimal(22,2)"


def _zero_money():
    return F.lit(0).cast(MONEY_SUM)


def order_rollup(lines: DataFrame) -> DataFrame:
    """One row per order: its customer, store, date and the sum of its non-NULL line totals."""
    return lines.groupBy("order_id", "customer_id", "store_id", "order_date").agg(
        F.sum("line_total").alias("order_revenue")
    )


def customer_sales_summary(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue and first and last order date per buying customer, and whether the account exists.

    Guest orders (NULL customer) are left out.  The Fleet account's many
    orders are combined map-side before the shuffle on ``customer_id``.
    """
    orders = order_rollup(lines.where(F.col("customer_id").isNotNull()))
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    known = customers.select("customer_id", F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    return per_customer.join(known, "customer_id", "left").select(
        "customer_id",
        "orders",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_customer"),
    )


def revenue_by_loyalty_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders and buying customers by the customer's loyalty tier and segment.

    Sales are reduced to one row per customer before the customer lookup, so
    the join sees each account once however many orders it placed.  NULL or
    unknown customers fall under NULL tier and segment.
    """
    per_customer = order_rollup(lines).groupBy("customer_id").agg(
        F.sum("order_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_orders")
    )
    attrs = customers.select("customer_id", "loyalty_tier", "segment")
    return (
        per_customer.join(attrs, "customer_id", "left")
        .groupBy("loyalty_tier", "segment")
        .agg(
            F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("_orders").cast("long").alias("orders"),
            F.count("customer_id").alias("customers"),
        )
    )


def refund_cancel_rates_by_store(sales_orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Order count and cancellation and refund rates per store id found on the headers, NULL included."""
    per_store = distinct_headers(sales_orders).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "Refunded").alias("refunded"),
    )
    names = stores.select("store_id", "store_name").dropDuplicates(["store_id"])
    return per_store.join(names, "store_id", "left").select(
        "store_id",
        "store_name",
        "orders",
        "cancelled",
        "refunded",
        exprs.percent_round("cancelled", "orders").alias("cancel_rate_pct"),
        exprs.percent_round("refunded", "orders").alias("refund_rate_pct"),
    )


def store_rolling_revenue(lines: DataFrame, days: int = 90) -> DataFrame:
    """Daily revenue per store with its total over the trailing ``days`` calendar days.

    Lines are summed per (store, day) first; the range frame then runs over
    at most one row per store per day, whatever the data volume.
    """
    daily = (
        lines.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("store_id", "order_date")
        .agg(F.coalesce(F.sum("line_total"), _zero_money()).cast(MONEY_SUM).alias("day_revenue"))
    )
    w = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "store_id",
        "order_date",
        "day_revenue",
        F.sum("day_revenue").over(w).cast(MONEY_SUM).alias("rolling_90d_revenue"),
    )


def yoy_revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per category with the previous year's revenue and the change in percent."""
    yearly = (
        lines.where(F.col("order_date").isNotNull())
        .join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("category", F.year("order_date").cast("int").alias("year"))
        .agg(F.coalesce(F.sum("line_total"), _zero_money()).cast(MONEY_SUM).alias("revenue"))
    )
    prev = yearly.select(
        F.col("category").alias("_pc"), (F.col("year") + 1).alias("_py"), F.col("revenue").alias("prev_revenue")
    )
    joined = yearly.join(
        prev, yearly["category"].eqNullSafe(prev["_pc"]) & (yearly["year"] == prev["_py"]), "left"
    )
    return joined.select(
        "category",
        "year",
        "revenue",
        "prev_revenue",
        exprs.safe_pct_change("revenue", "prev_revenue").alias("yoy_pct"),
    )


def top_stores_per_region(lines: DataFrame, stores: DataFrame, year: int, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue stores of each region in ``year``; ties by store id.

    Revenue is summed per store before ranking, so the per-region window
    holds one row per store.
    """
    per_store = (
        lines.where(exprs.year_range("order_date", year))
        .groupBy("store_id")
        .agg(F.sum("line_total").alias("_revenue"))
    )
    known = per_store.join(stores.select("store_id", "store_name", "region"), "store_id", "inner")
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("store_id").asc())
    ranked = known.select(
        "region",
        "store_id",
        "store_name",
        F.coalesce(F.col("_revenue"), _zero_money()).cast(MONEY_SUM).alias("revenue"),
    ).withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("region", "position", "store_id", "store_name", "revenue")


def weekend_vs_weekday_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, orders and average order value on weekend days versus weekdays."""
    orders = order_rollup(lines.where(F.col("order_date").isNotNull()))
    return (
        orders.groupBy(exprs.is_weekend("order_date").alias("is_weekend"))
        .agg(F.sum("order_revenue").alias("_revenue"), F.count(F.lit(1)).alias("orders"))
        .select(
            "is_weekend",
            F.col("_revenue").cast(MONEY_SUM).alias("revenue"),
            "orders",
            F.try_divide(F.col("_revenue").cast("double"), F.col("orders")).alias("avg_order_value"),
        )
    )


def product_pair_affinity(lines: DataFrame) -> DataFrame:
    """Products bought together: orders holding both of each pair, and the lift over chance.

    Lines are reduced to distinct (order, product) pairs, so an order
    contributes at most one row per product however many lines it has.  The
    self-join on ``order_id`` runs on data already partitioned by order, and
    pair counts are combined inside each task before the only shuffle, on the
    pair itself.  The baskets are checkpointed once, so N (a scalar subquery)
    and the pair counts read them without recomputing the line join.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    baskets = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct().checkpoint()
    n_orders = baskets.select(F.countDistinct("order_id")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    together = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    pa = per_product.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    pb = per_product.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return (
        together.join(pa, "product_a")
        .join(pb, "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (
                F.col("orders_together").cast("double")
                * n_orders.cast("double")
                / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double"))
            ).alias("lift"),
        )
    )


def claim_after_purchase(lines: DataFrame, warranty_claims: DataFrame) -> DataFrame:
    """For each claim, the customer's first purchase date of that product and the days since it.

    Purchases are reduced to one row per (customer, product) before the
    join, so a customer with a third of all orders is combined map-side.
    """
    first = (
        lines.where(
            F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("order_date").isNotNull()
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_date").alias("first_purchase_date"))
    )
    claims = warranty_claims.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    return claims.join(first, ["customer_id", "product_id"], "left").select(
        "claim_id",
        "first_purchase_date",
        F.datediff("claim_date", "first_purchase_date").cast("int").alias("days_since_purchase"),
    )


def service_before_claim(warranty_claims: DataFrame, service_events: DataFrame, days: int = 30) -> DataFrame:
    """For each claim, the visits for the same customer and product in the ``days`` days up to it.

    Visits are counted per (customer, product, day), and days are cut into spans
    of ``days + 1``: the days looked back from a claim lie in its own span or the
    one before, so each claim meets the daily counts of two spans.  Work is
    linear in claims and visits: no claim is paired with every visit of a busy
    customer.
    """
    keys = ["customer_id", "product_id"]
    span = lambda date: F.floor(F.unix_date(date) / F.lit(days + 1))
    claims = warranty_claims.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("claim_date").isNotNull()
    ).select("claim_id", *keys, "claim_date")
    # Spark's size estimate leaves out the rows that explode adds, so it would broadcast too many of them
    claim_spans = claims.withColumn("_span", F.explode(F.array(span("claim_date") - 1, span("claim_date")))).hint("merge")
    daily = (
        service_events.where(
            F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("service_date").isNotNull()
        )
        .groupBy(*keys, "service_date")
        .agg(F.count(F.lit(1)).alias("visits"))
        .withColumn("_span", span("service_date"))
    )
    matched = (
        claim_spans.join(daily, [*keys, "_span"], "inner")
        .where(F.col("service_date").between(F.date_sub("claim_date", days), F.col("claim_date")))
        .groupBy("claim_id")
        .agg(F.sum("visits").alias("prior_visits"), F.max("service_date").alias("last_visit_date"))
    )
    return claims.join(matched, "claim_id", "left").select(
        "claim_id",
        F.coalesce(F.col("prior_visits"), F.lit(0)).cast("long").alias("prior_visits"),
        "last_visit_date",
    )


def claims_by_reason_resolution(warranty_claims: DataFrame) -> DataFrame:
    """Claim count, total and mean reimbursement by claim reason and resolution (NULL resolution is pending)."""
    return warranty_claims.groupBy("claim_reason", "resolution").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("reimbursed_amount").cast(MONEY_SUM).alias("reimbursed"),
        F.avg(F.col("reimbursed_amount").cast("double")).alias("avg_reimbursed"),
    )


def monthly_reimbursements(warranty_claims: DataFrame) -> DataFrame:
    """Claims, approvals, pending claims and reimbursement paid per month of claim date."""
    return warranty_claims.groupBy(exprs.month_start("claim_date").alias("claim_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("resolution") == "Approved").alias("approved"),
        F.count_if(F.col("resolution").isNull()).alias("pending"),
        F.coalesce(F.sum("reimbursed_amount"), _zero_money()).cast(MONEY_SUM).alias("reimbursed"),
    )


def service_visits_by_store_type(service_events: DataFrame, stores: DataFrame) -> DataFrame:
    """Service visits and distinct serviced customers by store type and service type."""
    return (
        service_events.join(stores.select("store_id", "store_type"), "store_id", "left")
        .groupBy("store_type", "service_type")
        .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("customer_id").alias("customers"))
    )


def warranty_cost_by_model(products: DataFrame, lines: DataFrame, warranty_claims: DataFrame) -> DataFrame:
    """Units sold, claims and reimbursement per tire model and category, with claims and cost per unit.

    SKUs sharing a model name are pooled.  Sales and claims are each reduced
    to one row per product before they meet the catalog.
    """
    units = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("_units"))
    claims = warranty_claims.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_claims"), F.sum("reimbursed_amount").alias("_paid")
    )
    per_model = (
        products.select("product_id", "model_name", "category")
        .join(units, "product_id", "left")
        .join(claims, "product_id", "left")
        .groupBy("model_name", "category")
        .agg(
            F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units_sold"),
            F.coalesce(F.sum("_claims"), F.lit(0)).cast("long").alias("claims"),
            F.coalesce(F.sum("_paid"), _zero_money()).cast(MONEY_SUM).alias("reimbursed"),
        )
    )
    return per_model.select(
        "*",
        F.try_divide(F.col("claims") * F.lit(1000.0), F.col("units_sold")).alias("claims_per_1000_units"),
        F.try_divide(F.col("reimbursed").cast("double"), F.col("units_sold")).alias("reimbursed_per_unit"),
    )


def service_attach_rate_by_store(lines: DataFrame, service_events: DataFrame, days: int = 90) -> DataFrame:
    """Share of each store's orders whose customer came back to the same store for service within ``days`` days.

    Orders whose ``days`` days run past the last recorded visit are left out, as
    their customers may still come.  An order is attached when the same customer has a service visit at the
    same store on the order date or up to ``days`` days after it.  Visits are
    reduced to distinct (customer, store, day) and bucketed into ``days + 1``-
    day blocks; each order looks only at its own block and the next, so every
    order is compared with at most ``2 * (days + 1)`` visit days however busy
    the customer is.
    """
    width = days + 1
    keys = ["customer_id", "store_id"]
    last_visit = service_events.agg(F.max("service_date")).scalar()
    orders = (
        order_rollup(lines)
        .where(F.date_add("order_date", days) <= last_visit)
        .where(F.col("customer_id").isNotNull() & F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
        .select("order_id", *keys, "order_date")
    )
    visit_days = (
        service_events.where(
            F.col("customer_id").isNotNull() & F.col("store_id").isNotNull() & F.col("service_date").isNotNull()
        )
        .select(*keys, "service_date")
        .distinct()
        .withColumn("_block", F.floor(F.unix_date("service_date") / F.lit(width)))
    )
    candidates = orders.select(
        "order_id",
        *keys,
        "order_date",
        F.explode(
            F.array(
                F.floor(F.unix_date("order_date") / F.lit(width)),
                F.floor(F.unix_date("order_date") / F.lit(width)) + 1,
            )
        ).alias("_block"),
    )
    attached = (
        candidates.join(visit_days, [*keys, "_block"], "inner")
        .where(
            (F.col("service_date") >= F.col("order_date"))
            & (F.col("service_date") <= F.date_add(F.col("order_date"), days))
        )
        .select("order_id")
        .distinct()
        .withColumn("_attached", F.lit(True))
    )
    return (
        orders.join(attached, "order_id", "left")
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_attached")).alias("attached_orders"),
        )
        .withColumn("attach_rate_pct", exprs.percent_round("attached_orders", "orders"))
    )


def repeat_purchase_rate_by_segment(lines: DataFrame, customers: DataFrame, days: int = 365) -> DataFrame:
    """Share of each segment's buying customers who order again within ``days`` days of their first order.

    Orders are reduced to distinct (customer, order day) and each customer's
    first order day is one aggregate; a customer repeats when another order
    day falls in ``(first, first + days]``.  Customers whose ``days`` days run past
    the last recorded order are left out.  NULL or unknown customers' orders
    are left out of the rate; unknown segments count under NULL.
    """
    order_days = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    last_order = order_days.agg(F.max("order_date")).scalar()
    first = (
        order_days.groupBy("customer_id")
        .agg(F.min("order_date").alias("_first"))
        .where(F.date_add("_first", days) <= last_order)
    )
    repeaters = (
        order_days.join(first, "customer_id")
        .where((F.col("order_date") > F.col("_first")) & (F.col("order_date") <= F.date_add("_first", days)))
        .select("customer_id")
        .distinct()
        .withColumn("_repeat", F.lit(True))
    )
    segments = customers.select("customer_id", "segment")
    return (
        first.join(repeaters, "customer_id", "left")
        .join(segments, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("buying_customers"),
            F.count_if(F.col("_repeat")).alias("repeat_customers"),
        )
        .withColumn("repeat_rate_pct", exprs.percent_round("repeat_customers", "buying_customers"))
    )
