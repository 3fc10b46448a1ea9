"""Tire sensor analyses: daily rollups, tire state, wear fits, delivery quality and sketches.

A tire is a (customer, product, wheel position) mount.  Per-tire work is an
aggregate (partial, then final), never a window over a tire's readings, so a
fleet account with a third of all readings is combined map-side and no task
holds a whole group.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.sources.store import ensure_checkpoint_dir
from starmart.operators.dedupe import distinct_readings
from starmart.operators.short import broadcast_if_short

TIRE = ("customer_id", "product_id", "location")

# Start of the reading time axis used by per-tire wear fits.
WEAR_ORIGIN = dt.datetime(2022, 1, 1)

LATE_AFTER_HOURS = 48


def mounted(readings: DataFrame) -> DataFrame:
    """Readings that identify a tire: customer, product and position all present."""
    return readings.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("location").isNotNull()
    )


def telemetry_daily_rollup(tire_telemetry: DataFrame) -> DataFrame:
    """Readings and mean and minimum sensor values per product and reading date."""
    return (
        distinct_readings(tire_telemetry, "product_id", "reading_ts", "tread_depth_32nds", "tire_pressure_psi", "ambient_temp_f")
        .groupBy("product_id", F.col("reading_ts").cast("date").alias("reading_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.col("tread_depth_32nds").cast("double")).alias("avg_tread"),
            F.min("tread_depth_32nds").alias("min_tread"),
            F.avg(F.col("tire_pressure_psi").cast("double")).alias("avg_pressure"),
            F.avg(F.col("ambient_temp_f").cast("double")).alias("avg_temp_f"),
        )
    )


def tire_replacement_due(tire_telemetry: DataFrame, limit: Decimal = Decimal("4.00")) -> DataFrame:
    """Tires whose latest measured tread (greatest time, then greatest reading id) is at or below ``limit``.

    The latest reading is a maximum, which repeated deliveries cannot change,
    so the readings go straight into one partial-then-final aggregate per tire
    without a de-duplication shuffle.
    """
    latest = (
        mounted(tire_telemetry)
        .where(F.col("tread_depth_32nds").isNotNull())
        .groupBy(*TIRE)
        .agg(F.max(F.struct("reading_ts", "telemetry_id", "tread_depth_32nds")).alias("_last"))
    )
    return latest.where(F.col("_last.tread_depth_32nds") <= F.lit(limit)).select(
        *TIRE,
        F.col("_last.reading_ts").alias("reading_ts"),
        F.col("_last.telemetry_id").alias("telemetry_id"),
        F.col("_last.tread_depth_32nds").alias("tread_depth_32nds"),
    )


def tread_wear_projection(
    tire_telemetry: DataFrame,
    minimum: float = 2.0,
    origin: dt.datetime = WEAR_ORIGIN,
) -> DataFrame:
    """Per-tire least-squares fit of tread on time, and the projected day tread reaches ``minimum``.

    ``t`` is fractional days since ``origin``.  The fit comes from the
    aggregate ``regr_slope`` / ``regr_intercept``; tires with fewer than two
    distinct times have no fit and no row.  A projection beyond the date
    range Spark can represent is NULL.
    """
    t = exprs.days_since("reading_ts", origin)
    tread = F.col("tread_depth_32nds").cast("double")
    fits = (
        mounted(distinct_readings(tire_telemetry, *TIRE, "reading_ts", "tread_depth_32nds"))
        .where(F.col("tread_depth_32nds").isNotNull() & F.col("reading_ts").isNotNull())
        .groupBy(*TIRE)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.var_pop(t).alias("_var_t"),
            F.regr_slope(tread, t).alias("_b"),
            F.regr_intercept(tread, t).alias("_a"),
        )
        .where(F.col("_var_t") > 0)
    )
    t_min = (F.lit(minimum) - F.col("_a")) / F.col("_b")
    origin_date = exprs.date_literal(origin.date())
    # dates run from year 1 to year 9999
    first_day, last_day = ((edge - origin.date()).days for edge in (dt.date.min, dt.date.max))
    projected = F.when(
        (F.col("_b") < 0) & (F.floor(t_min) >= first_day) & (F.floor(t_min) <= last_day),
        F.date_add(origin_date, F.floor(t_min).cast("int")),
    )
    return fits.select(
        *TIRE,
        "readings",
        (F.lit(-30.0) * F.col("_b")).alias("wear_per_30_days"),
        projected.alias("projected_date"),
    )


def delay_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("reading_ts"), F.col("ingest_ts"))


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """True when a reading arrived more than ``hours`` after it was taken."""
    return delay_micros() > F.lit(hours * 3_600_000_000)


def late_arrival_report(tire_telemetry: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Readings, late readings and the largest delay in hours, per month of reading."""
    return (
        distinct_readings(tire_telemetry, "reading_ts", "ingest_ts")
        .groupBy(exprs.month_start("reading_ts").alias("reading_month"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(is_late(hours)).alias("late_readings"),
            (F.max(delay_micros()).cast("double") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


def redelivery_report(tire_telemetry: DataFrame) -> DataFrame:
    """Deliveries, distinct readings, readings delivered more than once and extra deliveries per position.

    Copies of a reading are identical rows, so counting per reading id and
    position gives the copies of each reading in one partial aggregate.
    """
    per_reading = tire_telemetry.groupBy("telemetry_id", "location").agg(F.count(F.lit(1)).alias("copies"))
    return per_reading.groupBy("location").agg(
        F.sum("copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("copies") > 1).alias("repeated_readings"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("extra_deliveries"),
    )


# ---------------------------------------------------------------------------
# Sketches and sampling
# ---------------------------------------------------------------------------


def approx_distinct_customers_by_month(tire_telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting customers per month of reading.

    Repeated deliveries cannot change a distinct count, so the readings are
    not de-duplicated first.  With ``rsd`` 1 % the typical error is about 1 %
    and 5 % lies beyond five standard errors.
    """
    return tire_telemetry.groupBy(exprs.month_start("reading_ts").alias("reading_month")).agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("double").alias("approx_customers")
    )


def approx_pressure_percentiles_by_product(tire_telemetry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of tire pressure per product from a quantile sketch.

    ``percentile_approx`` keeps a mergeable summary per product, so each
    product is summarised map-side; the rank error is at most ``1/accuracy``
    of the product's readings, which makes small products exact.
    """
    p = F.col("tire_pressure_psi")
    q = (
        distinct_readings(tire_telemetry, "product_id", "tire_pressure_psi")
        .where(p.isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx(p, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return q.select(
        "product_id",
        "readings",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_customers_by_readings(tire_telemetry: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all readings with a customer, with their reading counts.

    Counts are exact: one partial aggregate per customer after removing
    repeated deliveries, so a customer with a third of the feed is combined
    map-side.  The per-customer counts are checkpointed once; the total N is
    a scalar subquery over them.
    """
    ensure_checkpoint_dir(tire_telemetry.sparkSession)
    counts = (
        distinct_readings(tire_telemetry, "customer_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("approx_readings"))
        .checkpoint()
    )
    total = counts.agg(F.sum("approx_readings")).scalar()
    return counts.where(F.col("approx_readings").cast("double") >= total.cast("double") * F.lit(share))


def uniform_hash(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stratified_telemetry_sample(
    tire_telemetry: DataFrame, fraction: float = 0.01, seed: int = 7, accuracy: int = 100_000
) -> DataFrame:
    """A repeatable sample of ``fraction`` of the distinct readings of every product.

    Each reading gets a pseudo-random number from its id and the seed, so
    every copy of a reading gets the same number.  Within a product the
    readings whose number falls at or below that product's ``fraction``
    quantile are taken: every reading of a product has the same chance, and
    the sample size per product is ``fraction`` of its readings within the
    quantile sketch's rank error (repeated deliveries, about 1 %, shift it
    negligibly).  The thresholds are one small per-product aggregate; the
    sample is cut before repeated deliveries are dropped, so only the
    sampled rows reach the de-duplication shuffle.
    """
    u = uniform_hash(seed, "telemetry_id")
    thresholds = tire_telemetry.groupBy("product_id").agg(F.percentile_approx(u, fraction, accuracy).alias("_cut"))
    thresholds = broadcast_if_short(thresholds)
    marked = tire_telemetry.withColumn("_u", u)
    joined = marked.join(thresholds, marked["product_id"].eqNullSafe(thresholds["product_id"]), "inner").drop(
        thresholds["product_id"]
    )
    sampled = joined.where(F.col("_u") <= F.col("_cut"))
    return distinct_readings(sampled).select(
        "telemetry_id", "product_id", "customer_id", "reading_ts", "tread_depth_32nds", "tire_pressure_psi"
    )


LOW_PRESSURE_PSI = Decimal("28.00")


def low_pressure_lead_time(
    tire_telemetry: DataFrame, warranty_claims: DataFrame, threshold: Decimal = LOW_PRESSURE_PSI
) -> DataFrame:
    """For each claim, the first day its customer's tires of that product read below ``threshold``, and the lead.

    The earliest low reading on or before the claim date exists exactly when
    the earliest low reading of the (customer, product) pair falls on or
    before it, so one grouped minimum per pair (combined map-side) replaces
    any range join between claims and readings.  Repeated deliveries cannot
    change a minimum, so readings are not de-duplicated.  A pressure of 0.00 is
    a sensor glitch, not a low reading.
    """
    first_low = (
        tire_telemetry.where(
            (F.col("tire_pressure_psi") < F.lit(threshold))
            & (F.col("tire_pressure_psi") > 0)
            & F.col("customer_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min(F.col("reading_ts").cast("date")).alias("_first_low"))
    )
    claims = warranty_claims.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("claim_date").isNotNull()
    )
    joined = claims.join(first_low, ["customer_id", "product_id"], "left")
    before = F.when(F.col("_first_low") <= F.col("claim_date"), F.col("_first_low"))
    return joined.select(
        "claim_id",
        "customer_id",
        "product_id",
        "claim_date",
        before.alias("first_low_pressure_date"),
        F.datediff("claim_date", before).cast("int").alias("lead_days"),
    )


# Mean-pressure bands (psi) for comparing claim rates: [lower bound, upper bound).
PRESSURE_BANDS = ((None, 30.0, "under 30"), (30.0, 33.0, "30-33"), (33.0, 36.0, "33-36"), (36.0, None, "36 and over"))


def claim_rate_by_pressure_band(tire_telemetry: DataFrame, warranty_claims: DataFrame) -> DataFrame:
    """Share of customer-product pairs with a warranty claim, by the pair's mean tire pressure band.

    Pairs are those seen in the readings with a non-NULL mean pressure; the
    mean is over distinct readings without the sensor's 0.00 glitches.
    """
    keys = ["customer_id", "product_id"]
    pairs = (
        distinct_readings(tire_telemetry, *keys, "tire_pressure_psi")
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(*keys)
        .agg(F.avg(F.when(F.col("tire_pressure_psi") > 0, F.col("tire_pressure_psi")).cast("double")).alias("_pressure"))
        .where(F.col("_pressure").isNotNull())
    )
    claimed = warranty_claims.select(*keys).where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct().withColumn("_claim", F.lit(True))
    band = None
    for lo, hi, label in PRESSURE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_pressure") >= lo)
        if hi is not None:
            cond = cond & (F.col("_pressure") < hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    order = F.when(F.col("pressure_band") == PRESSURE_BANDS[0][2], 1)
    for i, (_, _, label) in enumerate(PRESSURE_BANDS[1:], start=2):
        order = order.when(F.col("pressure_band") == label, i)
    return (
        pairs.join(claimed, keys, "left")
        .groupBy(band.alias("pressure_band"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("_claim")).alias("claimed_pairs"))
        .select(
            "pressure_band",
            order.cast("int").alias("band_order"),
            "pairs",
            "claimed_pairs",
            exprs.percent_round("claimed_pairs", "pairs").alias("claim_rate_pct"),
        )
    )


def claim_rate_by_road_mix(tire_telemetry: DataFrame, warranty_claims: DataFrame) -> DataFrame:
    """Share of customer-product pairs with a warranty claim, by the road condition the pair reads most often.

    Road conditions compare after trimming blanks and lower-casing; ties go
    to the alphabetically first condition.  The most frequent condition is
    two grouped aggregates (counts per pair and road, then the smallest
    ``(-count, road)`` per pair), so no window holds a pair's readings.
    """
    keys = ["customer_id", "product_id"]
    road = F.lower(F.trim(F.col("road_condition")))
    per_road = (
        distinct_readings(tire_telemetry, *keys, "road_condition")
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select(*keys, road.alias("_road"))
        .where(F.col("_road").isNotNull() & (F.length("_road") > 0))
        .groupBy(*keys, "_road")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    dominant = per_road.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("_road").alias("r"))).alias("_top"))
    claimed = warranty_claims.select(*keys).where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct().withColumn("_claim", F.lit(True))
    return (
        dominant.join(claimed, keys, "left")
        .groupBy(F.col("_top.r").alias("road_condition"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("_claim")).alias("claimed_pairs"))
        .withColumn("claim_rate_pct", exprs.percent_round("claimed_pairs", "pairs"))
    )
