"""Small tables in the declared schemas, with rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import schemas


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.EXTRACTS[name]
    full = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(full, schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def m(s: str) -> Decimal:
    return Decimal(s)
