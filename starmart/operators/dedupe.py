"""De-duplication of re-delivered rows.

Order headers were appended twice by a rerun of the extract, and tire
readings are delivered at least once.  In both tables rows that share their
id are identical copies, so keeping one row per id is the same as a full-row
``distinct``.

Headers are hash-partitioned on ``order_id`` first: that one shuffle serves
both the de-duplication and the join of lines to headers on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_UNIQUE = "unique"


def mark_unique(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with a note in the schema that no two share their ``key``.

    The note stays with the column through filters and selections and in stored tables, and
    the functions below then leave the rows as they are.
    """
    return rows.withMetadata(key, {_UNIQUE: True})


def is_unique(rows: DataFrame, key: str) -> bool:
    return bool(rows.schema[key].metadata.get(_UNIQUE))


def distinct_headers(sales_orders: DataFrame) -> DataFrame:
    """One row per order header; identical repeated headers count once."""
    if is_unique(sales_orders, "order_id"):
        return sales_orders
    return sales_orders.repartition("order_id").dropDuplicates(["order_id", "order_date"])


def distinct_readings(tire_telemetry: DataFrame, *columns: str) -> DataFrame:
    """One row per tire reading; a reading delivered more than once counts once.

    Give the ``columns`` that are needed.  Copies agree in all of them, so a
    plain ``distinct`` of these and the id drops the repeats; it groups by hash
    where carrying text columns along would sort, and filters on any of them reach the scan.

    Readings are partitioned by their id first.  Few are repeated, so a ``distinct`` of each
    input split would drop next to nothing and hold the whole split in memory.
    """
    if columns:
        tire_telemetry = tire_telemetry.select("telemetry_id", *columns)
    if is_unique(tire_telemetry, "telemetry_id"):
        return tire_telemetry
    return tire_telemetry.repartition("telemetry_id").distinct()
