"""A copy of a retailer's tables that can be shown to others.

Names and contacts are left out, customer ids give way to keyed digests, and traits
that few customers share are blanked.  The digests are computed in Python tasks, since a secret
inside a SQL expression would be written to Spark's event log with the query plan.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.store import replace_table
from starmart.sources.tables import Tables

TRAITS = ("signup_year", "home_state", "loyalty_tier", "segment")
SHARED_FACTS = ("sales_orders", "tire_telemetry", "warranty_claims", "service_events", "tire_mounts")


def customer_key(secret: bytes) -> Callable[[str], Column]:
    """A function that turns a column of ids into 32 hex digits of their HMAC-SHA256 under ``secret``; NULL stays NULL."""

    @F.arrow_udf("string")
    def keyed(ids: pa.Array) -> pa.Array:
        known = ids.dictionary_encode()
        keys = [v and hmac.new(secret, v.encode(), hashlib.sha256).hexdigest()[:32] for v in known.dictionary.to_pylist()]
        return pa.array(keys, pa.string()).take(known.indices)

    return keyed


def blank_rare_traits(customers: DataFrame, least: int = 10) -> DataFrame:
    """``customers`` with the ``TRAITS`` blanked that would make fewer than ``least`` of them stand out.

    One trait after the other is blanked in all rows whose combination of traits is still too rare.
    In the end only the combination of four NULLs can be rare.  The steps run over the
    distinct combinations, which stay few however many customers there are.
    """
    left = {t: f"_{t}" for t in TRAITS}
    found = customers.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("_rows")).withColumns({new: F.col(t) for t, new in left.items()})
    for new in left.values():
        alike = F.sum("_rows").over(Window.partitionBy(*left.values()))
        found = found.withColumn("_alike", alike).withColumn(new, F.when(F.col("_alike") >= least, F.col(new)))
    kept = found.select(F.struct(*TRAITS).alias("_was"), *left.values())
    joined = customers.join(kept, F.struct(*TRAITS).eqNullSafe(F.col("_was")))
    return joined.select(*[F.col(left[c]).alias(c) if c in left else F.col(c) for c in customers.columns])


def store_shareable_copy(tables: Tables, secret: bytes, database: str = "shareable", least: int = 10) -> DataFrame:
    """Store the customers and what refers to them under ``customer_key`` in ``database``; return the stored customers.

    One id has the same key in every table and in every copy made with the same ``secret``.
    Technicians' notes are left out, as they may name people.
    """
    key = customer_key(secret)
    for name in SHARED_FACTS:
        rows = tables[name]
        columns = [key("customer_id").alias("customer_key") if c == "customer_id" else c for c in rows.columns if c != "notes"]
        replace_table(tables.spark, f"{database}.{name}", rows.select(*columns))
    customers = tables.customers.select(
        key("customer_id").alias("customer_key"), "segment", "loyalty_tier", "home_state", F.year("signup_date").alias("signup_year")
    )
    # in order of their keys, as the order of the ids would tell them
    shuffled = blank_rare_traits(customers, least).repartition("customer_key").sortWithinPartitions("customer_key")
    return replace_table(tables.spark, f"{database}.customers", shuffled)
