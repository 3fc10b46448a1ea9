"""Tables laid out for analyses, so that no query has to clean up or shuffle the facts again.

- Order headers and lines are dealt into equal buckets by order, and each header is stored once.  Joining
  them takes no shuffle.
- Each reading is stored once, in order of time, so a question about a period opens the files of that period.

New readings are added without touching the stored ones: they are compared
only with readings that arrived in the same span of time, as copies of a reading share their time of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dedupe import distinct_headers, distinct_readings, mark_unique
from starmart.sources import schemas
from starmart.sources.store import replace_table
from starmart.sources.tables import Tables

DATABASE = "analysis"
READINGS = f"{DATABASE}.tire_telemetry"


def _in_time_order(readings: DataFrame) -> DataFrame:
    return readings.repartitionByRange("reading_ts").sortWithinPartitions("reading_ts")


def store_analysis_tables(tables: Tables) -> dict[str, DataFrame]:
    """Store all tables anew in the database ``analysis`` and return them by name."""
    spark, by_order = tables.spark, {"sales_orders", "sales_order_items"}
    laid_out = {name: tables[name] for name in (*schemas.EXTRACTS, "tire_mounts")}
    laid_out["sales_orders"] = mark_unique(distinct_headers(tables.sales_orders), "order_id")
    laid_out["tire_telemetry"] = mark_unique(_in_time_order(distinct_readings(tables.tire_telemetry)), "telemetry_id")
    return {
        name: replace_table(spark, f"{DATABASE}.{name}", rows, bucket_by="order_id" if name in by_order else None)
        for name, rows in laid_out.items()
    }


def add_readings(spark: SparkSession, deliveries: DataFrame) -> DataFrame:
    """Append the readings among ``deliveries`` that are not stored yet, and return the stored table.

    Running it again with the same deliveries, or after a stop, adds nothing twice.
    """
    span = deliveries.agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")).first()
    if span["first"] is not None:
        edges = [F.lit(str(span[c])).cast("timestamp_ntz") for c in ("first", "last")]
        near = spark.table(READINGS).where(F.col("ingest_ts").between(*edges)).select("telemetry_id")
        new = distinct_readings(deliveries).join(near, "telemetry_id", "left_anti")
        _in_time_order(new).select(*spark.table(READINGS).columns).write.insertInto(READINGS)
    return spark.table(READINGS)
