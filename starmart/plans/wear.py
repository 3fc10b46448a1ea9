"""Wear of single fitted tires, followed over time.

Readings name a wheel position, not a tire.  A reading belongs to the one tire fitted there on
its date; where the workshop's log has none or several, the reading is left out.  A fleet
may have fitted thousands of tires at one position, so tires and readings are never paired: running totals of
how many are fitted, and of their numbers, tell the tire wherever the count is one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.operators.dedupe import distinct_readings
from starmart.plans.telemetry import TIRE, WEAR_ORIGIN, mounted
from starmart.plans.tires import GLITCH_TREAD

_MOMENTS = ("n", "t", "y", "tt", "ty")


def daily_wear(tire_telemetry: DataFrame, tire_mounts: DataFrame) -> DataFrame:
    """Per fitted tire and day, the sums that a straight line of tread on time is fitted from.

    Returns ``mount_id, customer_id, product_id, date``, the sums of 1, t, y, t x t and t x y, where t
    is days since ``WEAR_ORIGIN`` and y the tread, and the ``first`` and ``last`` t.  Glitch treads are left out.
    """
    readings = mounted(distinct_readings(tire_telemetry, *TIRE, "reading_ts", "tread_depth_32nds"))
    t, y = exprs.days_since("reading_ts", WEAR_ORIGIN), F.col("tread_depth_32nds").cast("double")
    measured = readings.where(F.col("reading_ts").isNotNull() & (F.col("tread_depth_32nds") != F.lit(GLITCH_TREAD)))
    days = measured.groupBy(*TIRE, F.col("reading_ts").cast("date").alias("date")).agg(
        *[F.sum(v).alias(name) for name, v in zip(_MOMENTS, (F.lit(1), t, y, t * t, t * y))],
        F.min(t).alias("first"),
        F.max(t).alias("last"),
    )
    off = F.when(F.col("removed_on").isNotNull(), F.greatest(F.date_add("removed_on", 1), F.col("mounted_on")))
    changes = tire_mounts.select(
        *TIRE,
        F.inline(
            F.array(
                F.struct(F.col("mounted_on").alias("date"), F.lit(1).alias("fitted"), F.col("mount_id").alias("numbers")),
                F.struct(off.alias("date"), F.lit(-1).alias("fitted"), (-F.col("mount_id")).alias("numbers")),
            )
        ),
    ).where(F.col("date").isNotNull())
    by_date = changes.groupBy(*TIRE, "date").agg(F.sum("fitted").alias("fitted"), F.sum("numbers").alias("numbers"))
    so_far = Window.partitionBy(*TIRE).orderBy("date")
    return (
        days.unionByName(by_date, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(so_far) for name in ("fitted", "numbers")})
        .where(F.col("n").isNotNull() & (F.col("fitted") == 1))
        .select(F.col("numbers").alias("mount_id"), "customer_id", "product_id", "date", *_MOMENTS, "first", "last")
    )


def abnormal_wear_spells(
    tire_telemetry: DataFrame,
    tire_mounts: DataFrame,
    products: DataFrame,
    first: dt.date = dt.date(2022, 4, 1),
    last: dt.date = dt.date(2025, 1, 1),
    days: int = 90,
    least_readings: int = 20,
    z: float = 2.0,
) -> DataFrame:
    """Since when and for how long tire models wear abnormally fast, by a check at every month's start.

    A check fits one wear rate per model to the readings of the ``days`` days before it (at most 90), with an
    intercept per tire, so a change of tires is no wear.  A model is abnormal when its rate
    lies more than ``z`` standard deviations above the mean of all models.
    """
    model = ["model_name", "category"]
    # the 90 days before 1 May begin on 31 January, four months' starts away
    months = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda k: F.add_months(F.trunc("date", "month"), k))
    checked = (
        daily_wear(tire_telemetry, tire_mounts)
        .join(products.select("product_id", *model), "product_id")
        .withColumn("check", F.explode(months))
        .where(exprs.within_dates("check", first, last) & (F.datediff("check", "date") <= days))
        .groupBy(*model, "check", "mount_id")
        .agg(*[F.sum(name).alias(name) for name in _MOMENTS])
    )
    # sums about each tire's own means
    tt, ty = (F.sum(F.col(a) - F.col("t") * F.col(b) / F.col("n")) for a, b in (("tt", "t"), ("ty", "y")))
    rates = (
        checked.groupBy(*model, "check")
        .agg(F.sum("n").alias("readings"), F.when(tt > 1e-6, -30 * ty / tt).alias("rate"))
        .where((F.col("readings") >= least_readings) & F.col("rate").isNotNull())
    )
    all_models, one_model = Window.partitionBy("check"), Window.partitionBy(*model).orderBy("check")
    score = F.try_divide(F.col("rate") - F.avg("rate").over(all_models), F.stddev_samp("rate").over(all_models))
    month = F.year("check") * 12 + F.month("check")
    return (
        rates.withColumn("z", score)
        .where(F.col("z") > z)
        .withColumn("spell", month - F.row_number().over(one_model))
        .groupBy(*model, "spell")
        .agg(F.min("check").alias("first_check"), F.max("check").alias("last_check"), F.count(F.lit(1)).cast("int").alias("checks"), F.max("z").alias("peak_z"))
        .drop("spell")
    )


def service_effect(service_events: DataFrame, tire_telemetry: DataFrame, tire_mounts: DataFrame, days: int = 90) -> DataFrame:
    """How fast the same tires wear in the ``days`` days before and after a service visit, by service type.

    A visit counts for every tire of its customer and product with readings at two times or more on
    both sides.  Rates are in 32nds of an inch per 30 days, one fit per service type and side with an intercept per case.

    Visits of one date share their tires' sums, so a fleet's visits and tires are paired at most
    once a day, and readings never meet visits at all: running sums over the days answer for every date.
    """
    pair = ["customer_id", "product_id"]
    worn = daily_wear(tire_telemetry, tire_mounts)
    visits = service_events.groupBy(*pair, F.col("service_date").alias("date"), "service_type").agg(F.count(F.lit(1)).alias("visits"))
    seen = worn.groupBy("mount_id", *pair).agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
    asked = (
        seen.join(visits.select(*pair, "date").distinct(), pair)
        .where((F.col("date") > F.col("_from")) & (F.col("date") < F.col("_to")))
        .select("mount_id", *pair, "date", F.lit(True).alias("asked"))
    )
    by_day = Window.partitionBy("mount_id").orderBy(F.unix_date("date"))
    sides = {"before": by_day.rangeBetween(-days, -1), "after": by_day.rangeBetween(1, days)}
    sums = {f"{side}_{m}": F.sum(m).over(w) for side, w in sides.items() for m in _MOMENTS}
    times = {f"{side}_span": F.max("last").over(w) - F.min("first").over(w) for side, w in sides.items()}
    cases = worn.unionByName(asked, allowMissingColumns=True).withColumns(sums | times).where("asked AND before_span > 0 AND after_span > 0")
    # sums about each case's own means
    about = {
        f"{side}_{a}{b}": F.sum(F.col(f"{side}_{a}{b}") - F.col(f"{side}_{a}") * F.col(f"{side}_{b}") / F.col(f"{side}_n"))
        for side in sides
        for a, b in ("tt", "ty")
    }
    by_date = cases.groupBy(*pair, "date").agg(F.count(F.lit(1)).alias("tires"), *[v.alias(name) for name, v in about.items()])
    rates = {side: -30 * F.try_divide(F.sum(F.col(f"{side}_ty") * F.col("visits")), F.sum(F.col(f"{side}_tt") * F.col("visits"))) for side in sides}
    return (
        by_date.join(visits, [*pair, "date"])
        .groupBy("service_type")
        .agg(F.sum(F.col("tires") * F.col("visits")).alias("cases"), *[rate.alias(f"wear_{side}") for side, rate in rates.items()])
        .withColumn("change", F.col("wear_after") - F.col("wear_before"))
    )
