"""Tire usage per model over the trailing 90 days, ready for every day.

Readings are summed up per model and day once; a day's figures are then a
window over at most a few hundred such sums.  The number of different tires cannot be summed.  It is
kept as a running balance instead: a tire joins the day after a reading and leaves when 90 days
have passed without another, so each tire counts once however often it reports.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.operators.dedupe import distinct_readings
from starmart.plans.calendar import CALENDAR_END, CALENDAR_START
from starmart.plans.telemetry import TIRE, mounted
from starmart.sources.store import replace_table

WINDOW_DAYS = 90
LOW_PRESSURE = Decimal("28.00")
MODEL = ("model_name", "category")
_SUMS = ("readings", "miles", "pressure", "pressures", "low_pressure_readings", "joining")


def trailing_usage(
    tire_telemetry: DataFrame,
    products: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Usage in the ``days`` days before each day from ``start`` to ``end``, per model with readings in them.

    Only readings dated within reach of these days are read.  Glitch pressures of 0 are left out of the mean.
    """
    first = start - dt.timedelta(days=days)
    dated = tire_telemetry.where((F.col("reading_ts") >= exprs.ntz_literal(first)) & (F.col("reading_ts") < exprs.ntz_literal(end)))
    readings = distinct_readings(dated, *TIRE, "reading_ts", "miles", "tire_pressure_psi")
    date, pressure = F.col("reading_ts").cast("date").alias("day"), F.col("tire_pressure_psi")
    # one row per tire and day, so neither a model nor a fleet account gathers readings in one task
    by_tire = readings.groupBy(*TIRE, date).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(F.col("miles").cast("long")), F.lit(0)).alias("miles"),
        F.coalesce(F.sum(F.when(pressure != 0, pressure)), F.lit(0)).alias("pressure"),
        F.count_if(pressure != 0).alias("pressures"),
        F.count_if((pressure > 0) & (pressure < F.lit(LOW_PRESSURE))).alias("low_pressure_readings"),
    )
    known = by_tire.join(products.select("product_id", *MODEL), "product_id")
    used = known.select(*MODEL, "day", *_SUMS[:-1], F.lit(0).alias("joining"))

    tire = Window.partitionBy(*TIRE).orderBy("day")
    around = mounted(known).select(*MODEL, "day", F.lag("day").over(tire).alias("before"), F.lead("day").over(tire).alias("after"))
    apart = lambda earlier, later: F.coalesce(F.datediff(later, earlier) > days, F.lit(True))
    steps = around.select(
        *MODEL,
        F.inline(
            F.array(
                F.struct(F.date_add("day", 1).alias("day"), apart("before", "day").cast("int").alias("joining")),
                F.struct(F.date_add("day", days + 1).alias("day"), (-apart("day", "after").cast("int")).alias("joining")),
            )
        ),
    )
    every = known.select(*MODEL).distinct().select(*MODEL, F.explode(F.sequence(exprs.date_literal(start), exprs.date_literal(end))).alias("day"))
    none = {name: F.lit(0) for name in _SUMS}
    rows = used.unionByName(steps.withColumns({n: none[n] for n in _SUMS[:-1]})).unionByName(every.withColumns(none))
    daily = rows.groupBy(*MODEL, "day").agg(*[F.sum(n).alias(n) for n in _SUMS])

    numbered = daily.withColumn("_number", F.datediff("day", exprs.date_literal(first)))
    model = Window.partitionBy(*MODEL).orderBy("_number")
    trailing = lambda name: F.sum(name).over(model.rangeBetween(-days, -1))
    return numbered.select(
        *MODEL,
        "day",
        trailing("readings").alias("readings"),
        F.sum("joining").over(model.rangeBetween(Window.unboundedPreceding, 0)).cast("long").alias("tires"),
        trailing("miles").alias("miles"),
        F.try_divide(trailing("pressure").cast("double"), trailing("pressures")).alias("mean_pressure"),
        trailing("low_pressure_readings").alias("low_pressure_readings"),
    ).where(exprs.within_dates("day", start, end) & (F.col("readings") > 0))


def refresh_trailing_usage(
    spark: SparkSession, tire_telemetry: DataFrame, products: DataFrame, since: dt.date = dt.date.min, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Bring the stored table ``telemetry.trailing_usage`` up to date and return it.

    Give the date of the earliest new reading as ``since``: days up to it keep their rows, as no window
    of theirs holds it, and later days are computed from the readings within their reach.
    """
    name = "telemetry.trailing_usage"
    if since < CALENDAR_START:
        return replace_table(spark, name, trailing_usage(tire_telemetry, products, end=end))
    kept = spark.table(name).where(F.col("day") <= exprs.date_literal(since))
    return replace_table(spark, name, kept.unionByName(trailing_usage(tire_telemetry, products, since + dt.timedelta(days=1), end)))
