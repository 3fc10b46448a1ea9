"""Deterministic demonstration data for the nine retail tables.

Customers, stores and products can be generated or given; all else grows with the
customers.  Row ``n`` (counting from 1) is a pure function of ``n`` and the parameters, so
the data is the same at any parallelism.  Cyclic attributes
pick the entry at ``n mod len(list)``; ids are a prefix and ``n`` zero-padded
to at least the given width, never truncated.  Dates hang off an explicit
``as_of`` date: facts fall in the three years before it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.exprs import date_literal, md5_bucket, ntz_literal, padded_id, padded_number, pick
from starmart.operators.line_numbers import number_rows
from starmart.operators.order_totals import finalize_order_headers
from starmart.plans.calendar import build_calendar
from starmart.sources import schemas
from starmart.sources.store import replace_table
from starmart.sources.tables import row_counts

DEMO_AS_OF = dt.date(2025, 1, 1)

# Cyclic value lists of the demonstration data, in the order they are picked.
CATEGORIES = ("All-Season", "Performance", "Winter", "Off-Road")
SPEED_RATINGS = ("H", "V", "W", "Y", "T")
CATEGORY_UPLIFT = {"All-Season": 0, "Performance": 60, "Winter": 30, "Off-Road": 40}
HOME_STATES = ("CA", "TX", "NY", "IL", "FL", "OH")
SEGMENTS = ("Retail", "Fleet")
STORE_TYPES = ("Company", "Dealer", "Online")
REGIONS = ("Northeast", "Midwest", "South", "West", "Mountain")
STORE_STATES = ("NY", "IL", "TX", "FL", "CA", "CO", "WA", "AZ")
PAYMENT_METHODS = ("Visa", "ACH", "Net30", "Mastercard")
ROAD_CONDITIONS = ("Dry", "Wet", "Snow", "Ice", "Off-road")
LOCATIONS = ("front_left", "front_right", "rear_left", "rear_right")
SERVICE_TYPES = ("Rotation", "Balance", "Alignment", "Repair")
CLAIM_REASONS = ("Premature wear", "Puncture", "Defect", "Sidewall", "Other")
RESOLUTIONS = ("Approved", "Denied", "Approved", "Partial credit", "Denied")


def demo_span(as_of: dt.date | None = DEMO_AS_OF) -> tuple[dt.date, int]:
    """Start of the demonstration span (three years before ``as_of``) and its length in days.

    ``as_of=None`` means today; pass a date for repeatable data.
    """
    as_of = as_of or dt.date.today()
    try:
        start = as_of.replace(year=as_of.year - 3)
    except ValueError:  # 29 February: Spark's add_months rule gives the 28th
        start = as_of.replace(year=as_of.year - 3, day=28)
    return start, (as_of - start).days


def _n(spark: SparkSession, rows: int) -> DataFrame:
    return spark.range(1, rows + 1).select(F.col("id").alias("n"))


def _mod(k: int) -> Column:
    return F.pmod(F.col("n"), F.lit(k))


def _days_after(start: dt.date, offset: Column) -> Column:
    return F.date_add(date_literal(start), offset.cast("int"))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def gen_products(spark: SparkSession, rows: int = 40) -> DataFrame:
    """Catalog: cyclic category and speed rating, composed size, list price with a category uplift."""
    category = pick(CATEGORIES, "n")
    uplift = F.element_at(
        F.create_map(*[x for c in CATEGORIES for x in (F.lit(c), F.lit(CATEGORY_UPLIFT[c]))]), category
    )
    df = _n(spark, rows).select(
        padded_id("PRD", "n", 4).alias("product_id"),
        padded_id("SKU", "n", 5).alias("sku"),
        F.concat(F.lit("Model "), padded_number("n", 3)).alias("model_name"),
        category.alias("category"),
        F.concat_ws("", (200 + _mod(101)).cast("string"), F.lit("/"), (35 + _mod(35)).cast("string"), F.lit("R"),
                    (15 + _mod(7)).cast("string")).alias("size"),
        pick(SPEED_RATINGS, "n").alias("speed_rating"),
        (80 + _mod(121) + uplift).alias("msrp"),
        _days_after(dt.date(2022, 1, 1), _mod(720)).alias("launch_date"),
    )
    return _conform(df, schemas.PRODUCTS)


def gen_customers(spark: SparkSession, as_of: dt.date | None = DEMO_AS_OF, rows: int = 3000) -> DataFrame:
    """Customers: first-match loyalty tier (Gold if 5 divides n, else Silver if 3 does), contact fields, signup date."""
    as_of = as_of or dt.date.today()
    customer_id = padded_id("CUST", "n", 6)
    tier = F.when(_mod(5) == 0, "Gold").when(_mod(3) == 0, "Silver").otherwise("Bronze")
    df = _n(spark, rows).select(
        customer_id.alias("customer_id"),
        F.concat(F.lit("First"), F.col("n").cast("string")).alias("first_name"),
        F.concat(F.lit("Last"), F.col("n").cast("string")).alias("last_name"),
        F.concat(F.lower(customer_id), F.lit("@example.com")).alias("email"),
        F.concat(F.lit("555-"), padded_number(1000 + _mod(9000), 4)).alias("phone"),
        tier.alias("loyalty_tier"),
        pick(SEGMENTS, "n").alias("segment"),
        padded_number(10000 + _mod(90000), 5).alias("home_zip"),
        pick(HOME_STATES, "n").alias("home_state"),
        F.lit("US").alias("home_country"),
        F.date_sub(date_literal(as_of), _mod(1000).cast("int")).alias("signup_date"),
    )
    return _conform(df, schemas.CUSTOMERS)


def gen_stores(spark: SparkSession, rows: int = 120) -> DataFrame:
    """Stores: cyclic type, region and state (state is not nested in region), open date."""
    df = _n(spark, rows).select(
        padded_id("STR", "n", 4).alias("store_id"),
        F.concat(F.lit("Store "), F.col("n").cast("string")).alias("store_name"),
        pick(STORE_TYPES, "n").alias("store_type"),
        pick(REGIONS, "n").alias("region"),
        pick(STORE_STATES, "n").alias("state"),
        F.lit("US").alias("country"),
        _days_after(dt.date(2020, 1, 1), _mod(1200)).alias("open_date"),
    )
    return _conform(df, schemas.STORES)


def _order_status() -> Column:
    return F.when(_mod(97) == 0, "Refunded").when(_mod(53) == 0, "Cancelled").otherwise("Completed")


def gen_orders(
    spark: SparkSession,
    as_of: dt.date = DEMO_AS_OF,
    rows: int = 60000,
    customers: int = 3000,
    stores: int = 120,
) -> DataFrame:
    """Order headers with round-robin customer, store and date, zero amounts, payment method and status.

    Keeps ``n`` and the line count ``item_count`` (1 + n mod 6) for the line
    generator; ``order_headers`` drops them.
    """
    start, days = demo_span(as_of)
    zero = F.lit(Decimal("0.00")).cast(schemas.MONEY)
    return _n(spark, rows).select(
        "n",
        padded_id("ORD", "n", 8).alias("order_id"),
        padded_id("CUST", 1 + _mod(customers), 6).alias("customer_id"),
        padded_id("STR", 1 + _mod(stores), 4).alias("store_id"),
        _days_after(start, _mod(days)).alias("order_date"),
        *[zero.alias(a) for a in ("subtotal", "discount", "tax", "shipping", "total")],
        pick(PAYMENT_METHODS, "n").alias("payment_method"),
        _order_status().alias("status"),
        (1 + _mod(6)).cast("int").alias("item_count"),
    )


def order_headers(orders: DataFrame) -> DataFrame:
    """Generated orders in the declared header schema."""
    return _conform(orders, schemas.ORDER_HEADERS)


def gen_order_items(orders: DataFrame, products: int = 40) -> DataFrame:
    """One to six lines per non-cancelled order, with hash-picked product, quantity and price.

    For line ``r`` (0-based) of order ``o`` the picks hash ``"{o}-{r}"``,
    ``"{o}-q-{r}"`` and ``"{o}-p-{r}"``.  Line ids number all lines 1..N in
    (order id, r) order without a single-partition window.
    """
    live = orders.where(F.col("status") != "Cancelled")
    k = F.col("item_count")
    lines = live.select(
        "order_id",
        F.explode(F.when(k > 0, F.sequence(F.lit(0), k - 1))).alias("r"),
    )
    o, r = F.col("order_id"), F.col("r").cast("string")
    priced = lines.select(
        "order_id",
        "r",
        padded_id("PRD", 1 + md5_bucket(F.concat_ws("-", o, r), products), 4).alias("product_id"),
        (1 + md5_bucket(F.concat(o, F.lit("-q-"), r), 4)).cast("int").alias("quantity"),
        (80 + md5_bucket(F.concat(o, F.lit("-p-"), r), 180)).cast(schemas.MONEY).alias("unit_price"),
    ).withColumn("line_total", (F.col("quantity") * F.col("unit_price")).cast(schemas.MONEY))
    numbered = number_rows(priced, [F.col("order_id").asc(), F.col("r").asc()], name="_position")
    return _conform(numbered.withColumn("order_item_id", padded_id("ITM", "_position", 10)), schemas.SALES_ORDER_ITEMS)


GENERATED_TELEMETRY = schemas._schema(*[(f.name, f.dataType) for f in schemas.TIRE_TELEMETRY.fields if f.name != "ingest_ts"])


def _turns(customers: DataFrame, products: DataFrame, thirds: int) -> tuple[DataFrame, DataFrame]:
    """Rows ``n`` = 1 to ``thirds`` / 3 for each customer, with the ``customer_id`` and ``product_id`` whose turn it is.

    Customers and products take turns in order of their ids.  Each customer lists the
    rows of its own turns, so only the small catalog is looked up.
    """
    (buyers, c), (goods, p) = _numbered_ids(customers, "customer_id", "_customer"), _numbered_ids(products, "product_id", "_product")
    first, last = F.when(F.col("_customer") == 1, c).otherwise(F.col("_customer") - 1).cast("long"), thirds * c // 3
    turns = F.when(first <= last, F.sequence(first, F.lit(last).cast("long"), F.lit(c).cast("long")))
    rows = buyers.select("customer_id", F.explode(turns).alias("n")).withColumn("_product", 1 + _mod(max(p, 1)))
    return rows.join(goods, "_product")


def gen_telemetry(customers: DataFrame, products: DataFrame, as_of: dt.date | None = DEMO_AS_OF) -> DataFrame:
    """Hourly readings, 200 for three customers: miles, speed, temperature, road, tread and pressure cycling on ``n``."""
    start, days = demo_span(as_of)
    df = _turns(customers, products, 200).select(
        padded_id("TEL", "n", 9).alias("telemetry_id"),
        "customer_id",
        "product_id",
        F.timestamp_add("HOUR", _mod(24 * days), ntz_literal(start)).alias("reading_ts"),
        (10 + _mod(90)).alias("miles"),
        (15 + _mod(70)).alias("avg_speed_mph"),
        (-10 + _mod(120)).alias("ambient_temp_f"),
        pick(ROAD_CONDITIONS, "n").alias("road_condition"),
        (F.lit(Decimal("12")) - F.lit(Decimal("0.2")) * _mod(10)).alias("tread_depth_32nds"),
        (F.lit(Decimal("33")) + F.lit(Decimal("0.3")) * _mod(10)).alias("tire_pressure_psi"),
        pick(LOCATIONS, "n").alias("location"),
    )
    return _conform(df, GENERATED_TELEMETRY)


def gen_service_events(customers: DataFrame, products: DataFrame, stores: DataFrame, as_of: dt.date | None = DEMO_AS_OF) -> DataFrame:
    """Service visits, 20 for three customers, with cyclic type and store, and empty notes."""
    start, days = demo_span(as_of)
    shops, s = _numbered_ids(stores, "store_id", "_store")
    df = _turns(customers, products, 20).withColumn("_store", 1 + _mod(max(s, 1))).join(shops, "_store").select(
        padded_id("SVC", "n", 8).alias("service_id"),
        "customer_id",
        "product_id",
        _days_after(start, _mod(days)).alias("service_date"),
        pick(SERVICE_TYPES, "n").alias("service_type"),
        "store_id",
        F.lit(None).cast("string").alias("notes"),
    )
    return _conform(df, schemas.SERVICE_EVENTS)


def gen_warranty_claims(customers: DataFrame, products: DataFrame, as_of: dt.date | None = DEMO_AS_OF) -> DataFrame:
    """Claims, 4 for three customers, with cyclic reason and resolution and a zero (7 divides n), half (11 divides n) or full payout."""
    start, days = demo_span(as_of)
    share = F.when(_mod(7) == 0, F.lit(Decimal("0"))).when(_mod(11) == 0, F.lit(Decimal("0.5"))).otherwise(
        F.lit(Decimal("1"))
    )
    df = _turns(customers, products, 4).select(
        padded_id("CLM", "n", 8).alias("claim_id"),
        "customer_id",
        "product_id",
        _days_after(start, _mod(days)).alias("claim_date"),
        pick(CLAIM_REASONS, "n").alias("claim_reason"),
        pick(RESOLUTIONS, "n").alias("resolution"),
        F.round((50 + _mod(300)).cast("decimal(10,0)") * share, 2).alias("reimbursed_amount"),
    )
    return _conform(df, schemas.WARRANTY_CLAIMS)


def build_demo_dataset(
    customers: DataFrame, stores: DataFrame, products: DataFrame, database: str = "demo", as_of: dt.date | None = DEMO_AS_OF
) -> DataFrame:
    """Store a complete demonstration data set of nine tables around the given customers, stores and catalog; report row counts.

    Headers are finalized before they are written, so no stored header ever
    shows unfilled amounts.  A rerun replaces every table with identical contents.
    """
    spark, as_of = customers.sparkSession, as_of or dt.date.today()
    start, days = demo_span(as_of)

    def store(name: str, rows: DataFrame) -> DataFrame:
        return replace_table(spark, f"{database}.{name}", rows)

    headers, lines = sales_for_catalog(spark, customers, stores, products, start=start, days=days)
    items = store("sales_order_items", _conform(lines.withColumn("order_item_id", padded_id("ITM", "line_no", 10)), schemas.SALES_ORDER_ITEMS))
    stored = {
        "calendar": store("calendar", build_calendar(spark, start, as_of)),
        "customers": store("customers", customers),
        "products": store("products", products),
        "sales_order_items": items,
        "sales_orders": store("sales_orders", finalize_order_headers(headers, items)),
        "service_events": store("service_events", gen_service_events(customers, products, stores, as_of)),
        "stores": store("stores", stores),
        "tire_telemetry": store("tire_telemetry", gen_telemetry(customers, products, as_of)),
        "warranty_claims": store("warranty_claims", gen_warranty_claims(customers, products, as_of)),
    }
    return row_counts(stored)


def _numbered_ids(table: DataFrame, key: str, number: str) -> tuple[DataFrame, int]:
    """The ids of ``table`` with their number from 1 in code-point order, and how many there are."""
    numbered = number_rows(table.select(key), [F.col(key)], name=number)
    return numbered, table.count()


def sales_for_catalog(
    spark: SparkSession,
    customers: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    orders_per_customer: int = 20,
    start: dt.date = dt.date(2022, 1, 1),
    days: int = 1096,
) -> tuple[DataFrame, DataFrame]:
    """Demonstration order headers, still without amounts, and lines for given customers, stores and products.

    Customers, stores and dates take turns; products, quantities and prices are
    hash-picked per line, so a rerun gives equal rows.  Lines carry ``line_no``, which
    numbers them from 1 by order, then by place.  Without stores or products their ids are NULL.
    """
    (buyers, c), (shops, s), (goods, p) = (
        _numbered_ids(table, key, f"_{key}")
        for table, key in ((customers, "customer_id"), (stores, "store_id"), (products, "product_id"))
    )
    orders = (
        _n(spark, orders_per_customer * c)
        .select(
            "n",
            padded_id("ORD", "n", 8).alias("order_id"),
            (1 + _mod(max(c, 1))).alias("_customer_id"),
            (1 + _mod(max(s, 1))).alias("_store_id"),
            _days_after(start, _mod(days)).alias("order_date"),
            pick(PAYMENT_METHODS, "n").alias("payment_method"),
            _order_status().alias("status"),
        )
        .join(buyers, "_customer_id", "left")
        .join(shops, "_store_id", "left")
    )
    o, r = F.col("order_id"), F.col("r").cast("string")
    lines = (
        orders.where(F.col("status") != "Cancelled")
        .withColumn("r", F.explode(F.sequence(F.lit(0), _mod(6).cast("int"))))
        .withColumns(
            {
                "_product_id": 1 + md5_bucket(F.concat_ws("-", o, r), max(p, 1)),
                "quantity": (1 + md5_bucket(F.concat(o, F.lit("-q-"), r), 4)).cast("int"),
                "unit_price": (80 + md5_bucket(F.concat(o, F.lit("-p-"), r), 180)).cast(schemas.MONEY),
            }
        )
        .join(goods, "_product_id", "left")
    )
    columns = ["order_id", "customer_id", "store_id", "order_date", "product_id", "quantity", "unit_price"]
    numbered = number_rows(lines.select("n", "r", *columns), [F.col("n"), F.col("r")], name="line_no").select(
        "line_no", *columns, (F.col("quantity") * F.col("unit_price")).cast(schemas.MONEY).alias("line_total")
    )
    return orders.select(*schemas.SALES_ORDERS.fieldNames()), numbered
