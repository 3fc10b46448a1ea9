"""Single tires over time: clean readings, rotation intervals, service lives and survival by model.

A fleet account may send a third of all readings and run many tires of one
product at a wheel position.  Readings are therefore summed up per tire and day
first, so whatever is ordered or looked up afterwards has at most one row
per tire and day, however many readings there are.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.operators.dedupe import distinct_readings
from starmart.plans.telemetry import TIRE, mounted

ROAD_SPELLINGS = ("Dry", "Wet", "Snow", "Ice", "Off-road")
GLITCH_PRESSURE = Decimal("0.00")
GLITCH_TREAD = Decimal("99.99")

CLEAN_COLUMNS = (
    "telemetry_id",
    "customer_id",
    "product_id",
    "reading_ts",
    "miles",
    "avg_speed_mph",
    "ambient_temp_f",
    "road_condition",
    "tread_depth_32nds",
    "tire_pressure_psi",
    "location",
)


def _repairs() -> dict[str, Column]:
    road, pressure, tread = (F.col(c) for c in ("road_condition", "tire_pressure_psi", "tread_depth_32nds"))
    plain = F.lower(F.trim(road))
    return {
        "road_condition": F.coalesce(*[F.when(plain == name.lower(), name) for name in ROAD_SPELLINGS], road),
        "tire_pressure_psi": F.when(pressure != F.lit(GLITCH_PRESSURE), pressure),
        "tread_depth_32nds": F.when(tread != F.lit(GLITCH_TREAD), tread),
    }


def _is_repaired() -> Column:
    return reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(new) for c, new in _repairs().items()])


def clean_readings(tire_telemetry: DataFrame) -> DataFrame:
    """One row per reading, with known road conditions spelled alike and sensor glitches blanked.

    ``is_repaired`` marks readings of which a value was changed.
    """
    new = _repairs()
    return distinct_readings(tire_telemetry, *CLEAN_COLUMNS[1:]).select(
        *[new.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS], _is_repaired().alias("is_repaired")
    )


def replaced_readings(tire_telemetry: DataFrame) -> DataFrame:
    """The readings that ``clean_readings`` repairs, as they were delivered."""
    return distinct_readings(tire_telemetry.where(_is_repaired()), *CLEAN_COLUMNS[1:])


def rotation_intervals(
    tire_telemetry: DataFrame, service_events: DataFrame, as_of: dt.date, most_days: int = 180, most_miles: int = 5000
) -> DataFrame:
    """Days and miles of every tire from its first reading to its rotations and on to ``as_of``.

    A rotation counts for all tires of its customer and product.  The last
    interval is open; an interval beyond either limit is overdue.
    """
    today = exprs.date_literal(as_of)
    driven = (
        mounted(distinct_readings(tire_telemetry, *TIRE, "reading_ts", "miles"))
        .where(F.col("reading_ts") < exprs.ntz_literal(dt.datetime.combine(as_of, dt.time())))
        .groupBy(*TIRE, F.col("reading_ts").cast("date").alias("date"))
        .agg(F.sum("miles").alias("miles"))
    )
    first = driven.groupBy(*TIRE).agg(F.min("date").alias("first"))
    rotated = (
        service_events.where((F.col("service_type") == "Rotation") & (F.col("service_date") < today))
        .select("customer_id", "product_id", F.col("service_date").alias("start"))
        .distinct()
    )
    later = first.join(rotated, ["customer_id", "product_id"]).where(F.col("start") > F.col("first"))
    starts = first.withColumnRenamed("first", "start").unionByName(later.drop("first")).withColumn("date", F.col("start"))
    by_tire = Window.partitionBy(*TIRE)
    return (
        driven.unionByName(starts, allowMissingColumns=True)
        # the latest start up to and including the day
        .withColumn("interval_start", F.max("start").over(by_tire.orderBy("date")))
        .groupBy(*TIRE, "interval_start")
        .agg(F.coalesce(F.sum("miles"), F.lit(0)).alias("miles"))
        .withColumn("_next", F.lead("interval_start").over(by_tire.orderBy("interval_start")))
        .withColumn("interval_end", F.coalesce("_next", today))
        .withColumn("days", F.date_diff("interval_end", "interval_start"))
        .select(
            *TIRE,
            "interval_start",
            "interval_end",
            "days",
            "miles",
            F.col("_next").isNull().alias("is_open"),
            ((F.col("days") > most_days) | (F.col("miles") > most_miles)).alias("is_overdue"),
        )
    )


def _claims_up_to(warranty_claims: DataFrame, asked: DataFrame) -> DataFrame:
    """Claims of each ``customer_id`` and ``product_id`` up to and including each ``date`` asked for."""
    pair = ["customer_id", "product_id"]
    claims = warranty_claims.select(*pair, F.col("claim_date").alias("date"), F.lit(1).alias("n")).dropna()
    days = claims.unionByName(asked.withColumn("n", F.lit(0))).groupBy(*pair, "date").agg(F.sum("n").alias("n"))
    return days.select(*pair, "date", F.sum("n").over(Window.partitionBy(*pair).orderBy("date")).alias("claims"))


def tire_lives(tire_mounts: DataFrame, tire_telemetry: DataFrame, warranty_claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Readings, miles, tread lost and claims of every tire between its mounting and its removal, or ``as_of``.

    A reading belongs to the tire mounted last at its position, unless that one
    was removed before.  Claims name no position and count for every tire
    of their customer and product in service on the day.
    """
    mounts = tire_mounts.withColumn("end_date", F.coalesce("removed_on", exprs.date_literal(as_of)))
    tread = F.when(
        F.col("tread_depth_32nds") != F.lit(GLITCH_TREAD), F.struct("reading_ts", "telemetry_id", "tread_depth_32nds")
    )
    daily = (
        mounted(distinct_readings(tire_telemetry, *TIRE, "reading_ts", "miles", "tread_depth_32nds"))
        .where(F.col("reading_ts").isNotNull())
        .groupBy(*TIRE, F.col("reading_ts").cast("date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("miles").alias("miles"),
            F.min(tread).alias("first"),
            F.max(tread).alias("last"),
            F.count(tread).alias("measured"),
        )
    )
    fitted = mounts.groupBy(*TIRE, F.col("mounted_on").alias("date")).agg(
        F.max(F.struct("mounted_on", "mount_id", "end_date")).alias("tire")
    )
    used = (
        daily.unionByName(fitted, allowMissingColumns=True)
        .withColumn("tire", F.max("tire").over(Window.partitionBy(*TIRE).orderBy("date")))
        .where(F.col("readings").isNotNull() & (F.col("date") <= F.col("tire.end_date")))
        .groupBy(F.col("tire.mount_id").alias("mount_id"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("miles").alias("miles"),
            (F.min("first")["tread_depth_32nds"] - F.max("last")["tread_depth_32nds"]).alias("lost"),
            F.sum("measured").alias("measured"),
        )
    )
    pair = ["customer_id", "product_id"]
    mounts = mounts.withColumn("_eve", F.date_sub("mounted_on", 1))
    asked = mounts.select(*pair, F.explode(F.array("_eve", "end_date")).alias("date"))
    claims = _claims_up_to(warranty_claims, asked)
    before = claims.withColumnsRenamed({"date": "_eve", "claims": "_before"})
    until = claims.withColumnsRenamed({"date": "end_date", "claims": "_until"})
    return (
        mounts.join(used, "mount_id", "left")
        .join(before, [*pair, "_eve"], "left")
        .join(until, [*pair, "end_date"], "left")
        .select(
            "mount_id",
            *TIRE,
            "mounted_on",
            "end_date",
            F.date_diff("end_date", "mounted_on").alias("life_days"),
            F.coalesce("readings", F.lit(0)).alias("readings"),
            F.coalesce("miles", F.lit(0)).alias("miles"),
            F.when(F.col("measured") > 1, F.col("lost")).cast("decimal(7,2)").alias("tread_lost"),
            F.greatest(F.coalesce(F.col("_until") - F.col("_before"), F.lit(0)), F.lit(0)).alias("claims"),
        )
    )


def tire_survival(tire_mounts: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier estimate of the share of each model's tires still in service at every age of a removal.

    Tires still on at ``as_of`` count as at risk up to their present age.
    """
    today = exprs.date_literal(as_of)
    is_removed = F.coalesce(F.col("removed_on") <= today, F.lit(False))
    group = ["model_name", "category"]
    ages = (
        tire_mounts.select(
            "product_id",
            F.date_diff(F.when(is_removed, F.col("removed_on")).otherwise(today), "mounted_on").alias("age_days"),
            is_removed.cast("long").alias("removed"),
        )
        .where("age_days >= 0")
        .join(products.select("product_id", *group), "product_id")
        .groupBy(*group, "age_days")
        .agg(F.count(F.lit(1)).alias("tires"), F.sum("removed").alias("removed"))
    )
    by_group = Window.partitionBy(*group)
    return (
        ages.withColumn("at_risk", F.sum("tires").over(by_group.orderBy(F.desc("age_days"))))
        .where("removed > 0")
        .withColumn("survival", F.product(1 - F.col("removed") / F.col("at_risk")).over(by_group.orderBy("age_days")))
        .select(*group, "age_days", "at_risk", "removed", "survival")
    )


def replacement_demand(
    tire_mounts: DataFrame, products: DataFrame, service_events: DataFrame, as_of: dt.date, ahead: tuple[int, ...] = (30, 60, 90)
) -> DataFrame:
    """Tires in service and how many of them each store can expect to replace within so many days, per category.

    A tire's chance comes from its category's Kaplan-Meier survival at its present and its future age.
    A customer's tires are divided among the stores by the customer's service visits; without any the store is NULL.
    """
    today = exprs.date_literal(as_of)
    is_removed = F.coalesce(F.col("removed_on") <= today, F.lit(False))
    ages = (
        tire_mounts.select(
            "customer_id",
            "product_id",
            F.date_diff(F.when(is_removed, F.col("removed_on")).otherwise(today), "mounted_on").alias("age"),
            is_removed.cast("long").alias("removed"),
        )
        .where("age >= 0")
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("customer_id", "category", "age")
        .agg(F.sum("removed").alias("removed"), F.sum(1 - F.col("removed")).alias("in_service"))
    )
    by_age = ages.groupBy("category", "age").agg(F.sum("removed").alias("removed"), F.sum("in_service").alias("in_service"))
    # the ages that are asked for join the ages of removals, and survival runs over both
    asked = by_age.where("in_service > 0").select("category", F.explode(F.array(*[F.col("age") + d for d in (0, *ahead)])).alias("age"))
    category = Window.partitionBy("category")
    survival = (
        by_age.unionByName(asked.distinct(), allowMissingColumns=True)
        .groupBy("category", "age")
        .agg(F.coalesce(F.sum("removed"), F.lit(0)).alias("removed"), F.coalesce(F.sum(F.col("removed") + F.col("in_service")), F.lit(0)).alias("tires"))
        .withColumn("at_risk", F.sum("tires").over(category.orderBy(F.desc("age"))))
        .withColumn("kept", F.when(F.col("removed") > 0, 1 - F.col("removed") / F.col("at_risk")).otherwise(1.0))
        .select(F.col("category").alias("_category"), F.col("age").alias("_age"), F.product("kept").over(category.orderBy("age")).alias("survival"))
    )
    lookup = lambda age, name: survival.select("_category", (F.col("_age") - age).alias("_age"), F.col("survival").alias(name))
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("age") == F.col("_age"))
    chances = by_age.where("in_service > 0").select("category", "age").join(lookup(0, "now"), same).drop("_category", "_age")
    for d in ahead:
        chances = chances.join(lookup(d, f"in_{d}"), same).drop("_category", "_age")
    chances = chances.select(
        F.col("category").alias("_category"),
        F.col("age").alias("_age"),
        F.array(*[F.struct(F.lit(d).alias("days_ahead"), (1 - F.col(f"in_{d}") / F.col("now")).alias("chance")) for d in ahead]).alias("chances"),
    )
    demand = (
        ages.where("in_service > 0")
        .join(chances, same)
        .select("customer_id", "category", "in_service", F.inline("chances"))
        .groupBy("customer_id", "category", "days_ahead")
        .agg(F.sum("in_service").alias("tires"), F.sum(F.col("in_service") * F.col("chance")).alias("expected"))
    )
    visits = service_events.where("store_id IS NOT NULL AND customer_id IS NOT NULL").groupBy("customer_id", "store_id").count()
    shares = visits.select("customer_id", "store_id", (F.col("count") / F.sum("count").over(Window.partitionBy("customer_id"))).alias("share"))
    share = F.coalesce("share", F.lit(1.0))
    return (
        demand.join(shares, "customer_id", "left")
        .groupBy("store_id", "category", "days_ahead")
        .agg(F.sum(F.col("tires") * share).alias("tires_in_service"), F.sum(F.col("expected") * share).alias("expected_tires"))
    )
