"""The date dimension.

A calendar row is a pure function of its date, so the attributes are plain
column expressions.  ``build_calendar`` materializes them for SQL users and
for the stored star schema; the metrics layer applies the same expressions to
the order date directly, guarded by the calendar's range, which gives the
same answer as a left join to the dimension without the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.sources import schemas

# Default calendar span of the retail data: three years, both ends included.
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2025, 1, 1)


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar attributes of date ``d`` keyed by dimension column name."""
    return {
        "date_key": d,
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": exprs.month_name(d),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_week": exprs.iso_day_of_week(d),
        "day_name": exprs.day_name(d),
        "is_weekend": exprs.is_weekend(d),
    }


def build_calendar(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with its calendar attributes.

    Rows come from ``spark.range``; nothing depends on the session time zone.
    """
    days = (end - start).days
    if days < 0:
        raise ValueError(f"calendar end {end} precedes start {start}")
    base = spark.range(0, days + 1, numPartitions=num_partitions or 1)
    d = F.date_add(exprs.date_literal(start), F.col("id").cast("int"))
    cols = calendar_columns(F.col("date_key"))
    return base.select(d.alias("date_key")).select(
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in schemas.CALENDAR.fields]
    )
