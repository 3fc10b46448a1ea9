"""Warranty claims: payouts that need a second look, and what was known before a claim.

One fleet account may hold a third of all tires and claims.  Tires and claims are
counted per customer, product and day first; running counts over those days
then answer how many there were on a date, without pairing claims with tires.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.operators.dedupe import distinct_readings

PAIR = ("customer_id", "product_id")
GLITCH_PRESSURE, LOW_PRESSURE, GLITCH_TREAD = Decimal("0.00"), Decimal("28.00"), Decimal("99.99")


def review_claims(warranty_claims: DataFrame, tire_mounts: DataFrame, products: DataFrame, repeat_days: int = 30) -> DataFrame:
    """Paid claims with at least one finding.

    A claim is questionable without a fitted tire (``not_fitted``), above the list price of
    the fitted ones (``over_value``), paid although denied, or paid within ``repeat_days`` of another.
    """
    paid = warranty_claims.where(F.col("reimbursed_amount") > 0)
    mounted = F.col("mounted_on")
    changes = tire_mounts.select(
        *PAIR,
        F.inline(
            F.array(
                F.struct(mounted.alias("claim_date"), F.lit(1).alias("fitted")),
                F.struct(F.greatest(F.date_add("removed_on", 1), mounted).alias("claim_date"), F.when(F.col("removed_on").isNotNull(), -1).alias("fitted")),
            )
        ),
    )
    asked = paid.select(*PAIR, "claim_date", F.lit(0).alias("fitted"), "claim_id")
    days = (
        asked.unionByName(changes.where("fitted IS NOT NULL"), allowMissingColumns=True)
        .dropna(subset=[*PAIR, "claim_date"])
        .groupBy(*PAIR, "claim_date")
        .agg(F.sum("fitted").alias("fitted"), F.min("claim_id").alias("first_claim"))
    )
    order = Window.partitionBy(*PAIR).orderBy("claim_date")
    claimed = F.when(F.col("first_claim").isNotNull(), F.col("claim_date"))
    known = days.select(
        *PAIR,
        "claim_date",
        "first_claim",
        F.sum("fitted").over(order).alias("tires_fitted"),
        F.last(claimed, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("claim_before"),
    ).where("first_claim IS NOT NULL")
    fitted = F.coalesce("tires_fitted", F.lit(0))
    sure = lambda finding: F.coalesce(finding, F.lit(False))
    found = (
        paid.join(known, [*PAIR, "claim_date"], "left")
        .join(products.select("product_id", "msrp"), "product_id", "left")
        .select(
            "claim_id",
            *PAIR,
            "claim_date",
            "reimbursed_amount",
            fitted.alias("tires_fitted"),
            (fitted == 0).alias("not_fitted"),
            sure((fitted > 0) & (F.col("reimbursed_amount") > fitted * F.col("msrp"))).alias("over_value"),
            sure(F.lower(F.trim("resolution")) == "denied").alias("paid_though_denied"),
            (sure(F.col("first_claim") < F.col("claim_id")) | sure(F.datediff("claim_date", "claim_before") <= repeat_days)).alias("repeated"),
        )
    )
    return found.where("not_fitted OR over_value OR paid_though_denied OR repeated")


def training_table(
    tire_telemetry: DataFrame,
    service_events: DataFrame,
    warranty_claims: DataFrame,
    first: dt.date = dt.date(2022, 4, 1),
    last: dt.date = dt.date(2024, 10, 1),
    days: int = 90,
) -> DataFrame:
    """What was known about each customer's tires of a product at every quarter's start, and whether a claim followed.

    A quarter is longer than the ``days`` looked back or ahead, so each reading, visit or
    claim belongs to one snapshot at most.  Readings that had not arrived by the snapshot are not known.
    """
    next_quarter = lambda date: F.add_months(F.trunc(date, "quarter"), 3)
    snapshots = exprs.within_dates("snapshot", first, last)
    before = lambda rows, date: rows.withColumn("snapshot", next_quarter(date)).where(snapshots & (F.datediff("snapshot", date) <= days)).dropna(subset=[*PAIR])

    pressure, tread = F.col("tire_pressure_psi"), F.col("tread_depth_32nds")
    readings = distinct_readings(tire_telemetry, *PAIR, "reading_ts", "miles", "tire_pressure_psi", "tread_depth_32nds", "ingest_ts")
    known = before(readings, F.col("reading_ts").cast("date")).where(F.col("ingest_ts") < F.col("snapshot").cast("timestamp_ntz"))
    key = ["snapshot", *PAIR]
    usage = known.groupBy(*key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(F.col("miles").cast("long")), F.lit(0)).alias("miles"),
        F.avg(F.when(pressure != F.lit(GLITCH_PRESSURE), pressure).cast("double")).alias("mean_pressure"),
        F.count_if((pressure > 0) & (pressure < F.lit(LOW_PRESSURE))).alias("low_pressure_readings"),
        F.min(F.when(tread != F.lit(GLITCH_TREAD), tread)).alias("min_tread"),
    )
    visits = before(service_events, F.col("service_date")).groupBy(*key).agg(F.count(F.lit(1)).alias("visits"))
    dated = warranty_claims.select(*PAIR, "claim_date").dropna().groupBy(*PAIR, "claim_date").agg(F.count(F.lit(1)).alias("n"))
    start = F.greatest(next_quarter(F.col("claim_date")), exprs.date_literal(first))
    later = F.when(start <= exprs.date_literal(last), F.sequence(start, exprs.date_literal(last), F.expr("INTERVAL 3 MONTHS")))
    earlier = dated.select(*PAIR, "n", F.explode(later).alias("snapshot")).groupBy(*key).agg(F.sum("n").alias("earlier_claims"))
    # a claim has a row for every later quarter, which Spark's size estimate leaves out, so it would broadcast too many
    ahead = dated.withColumn("snapshot", F.trunc("claim_date", "quarter")).where(snapshots & (F.datediff("claim_date", "snapshot") < days))
    follows = ahead.select(*key).distinct().withColumn("claim_follows", F.lit(True))
    joined = usage.join(visits, key, "left").join(earlier.hint("merge"), key, "left").join(follows, key, "left")
    return joined.fillna(0, ["visits", "earlier_claims"]).withColumn("claim_follows", F.coalesce("claim_follows", F.lit(False)))
