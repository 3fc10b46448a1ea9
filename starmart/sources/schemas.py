"""Declared schemas of the retail tables.

Each raw extract is read under an explicit ``StructType`` and bound to it by
column name.  Only the first column of each table is its key.  Keys and
references are declared, never enforced: the audits in
``starmart.plans.audit`` report where the data breaks them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(10, 2)
SENSOR = T.DecimalType(6, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", T.StringType()),
    ("sku", T.StringType()),
    ("model_name", T.StringType()),
    ("category", T.StringType()),
    ("size", T.StringType()),
    ("speed_rating", T.StringType()),
    ("msrp", PRICE),
    ("launch_date", T.DateType()),
)

CUSTOMERS = _schema(
    ("customer_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("loyalty_tier", T.StringType()),
    ("segment", T.StringType()),
    ("home_zip", T.StringType()),
    ("home_state", T.StringType()),
    ("home_country", T.StringType()),
    ("signup_date", T.DateType()),
)

STORES = _schema(
    ("store_id", T.StringType()),
    ("store_name", T.StringType()),
    ("store_type", T.StringType()),
    ("region", T.StringType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("open_date", T.DateType()),
)

CALENDAR = T.StructType(
    [
        T.StructField("date_key", T.DateType(), False),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("month_name", T.StringType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("day_of_week", T.IntegerType(), True),
        T.StructField("day_name", T.StringType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
    ]
)

# Order headers as extracted: the money columns are derived from the lines.
SALES_ORDERS = _schema(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("store_id", T.StringType()),
    ("order_date", T.DateType()),
    ("payment_method", T.StringType()),
    ("status", T.StringType()),
)

# Finished order headers, with the five amounts rolled up from the lines.
ORDER_HEADERS = _schema(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("store_id", T.StringType()),
    ("order_date", T.DateType()),
    ("subtotal", MONEY),
    ("discount", MONEY),
    ("tax", MONEY),
    ("shipping", MONEY),
    ("total", MONEY),
    ("payment_method", T.StringType()),
    ("status", T.StringType()),
)

SALES_ORDER_ITEMS = _schema(
    ("order_item_id", T.StringType()),
    ("order_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("line_total", MONEY),
)

TIRE_TELEMETRY = _schema(
    ("telemetry_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("reading_ts", T.TimestampNTZType()),
    ("miles", T.IntegerType()),
    ("avg_speed_mph", SENSOR),
    ("ambient_temp_f", SENSOR),
    ("road_condition", T.StringType()),
    ("tread_depth_32nds", SENSOR),
    ("tire_pressure_psi", SENSOR),
    ("location", T.StringType()),
    ("ingest_ts", T.TimestampNTZType()),
)

WARRANTY_CLAIMS = _schema(
    ("claim_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("claim_date", T.DateType()),
    ("claim_reason", T.StringType()),
    ("resolution", T.StringType()),
    ("reimbursed_amount", MONEY),
)

SERVICE_EVENTS = _schema(
    ("service_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("service_date", T.DateType()),
    ("service_type", T.StringType()),
    ("store_id", T.StringType()),
    ("notes", T.StringType()),
)

# The workshop's log of tires going on and coming off.
TIRE_MOUNTS = _schema(
    ("mount_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("location", T.StringType()),
    ("mounted_on", T.DateType()),
    ("removed_on", T.DateType()),
)

# The eight raw extracts of the core tables, in load order.
EXTRACTS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "stores": STORES,
    "customers": CUSTOMERS,
    "sales_orders": SALES_ORDERS,
    "sales_order_items": SALES_ORDER_ITEMS,
    "tire_telemetry": TIRE_TELEMETRY,
    "warranty_claims": WARRANTY_CLAIMS,
    "service_events": SERVICE_EVENTS,
}

# Every table that can be read by name.
DECLARED: dict[str, T.StructType] = {**EXTRACTS, "tire_mounts": TIRE_MOUNTS}

# Declared column defaults; they fill a column only when the extract lacks it.
DEFAULTS: dict[str, dict[str, str]] = {
    "customers": {"home_country": "US"},
    "stores": {"country": "US"},
}

# Declared primary key of each raw table (always its first column).
KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in EXTRACTS.items()}


@dataclass(frozen=True)
class Relationship:
    """A documented, unenforced many-to-one reference from a child column to a parent key."""

    child: str
    column: str
    parent: str
    parent_key: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column} -> {self.parent}.{self.parent_key}"


# Documented references between the raw tables.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("sales_orders", "customer_id", "customers", "customer_id"),
    Relationship("sales_orders", "store_id", "stores", "store_id"),
    Relationship("sales_order_items", "order_id", "sales_orders", "order_id"),
    Relationship("sales_order_items", "product_id", "products", "product_id"),
    Relationship("tire_telemetry", "customer_id", "customers", "customer_id"),
    Relationship("tire_telemetry", "product_id", "products", "product_id"),
    Relationship("warranty_claims", "customer_id", "customers", "customer_id"),
    Relationship("warranty_claims", "product_id", "products", "product_id"),
    Relationship("service_events", "customer_id", "customers", "customer_id"),
    Relationship("service_events", "product_id", "products", "product_id"),
    Relationship("service_events", "store_id", "stores", "store_id"),
)
