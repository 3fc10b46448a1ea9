"""What customers do over time: repeat buying by cohort, event timelines, and what notes say before a claim.

One customer may hold a third of all rows.  Order within a customer is therefore
settled between days first, on one row per customer and day, and then
within each day, so no task needs all of a customer's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.operators.dedupe import distinct_headers
from starmart.sources.store import ensure_checkpoint_dir


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Buyers and revenue of every month's new customers, in that month and each later one.

    All of a cohort buy in its first month, so that month's buyers are its size.
    """
    months = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", exprs.month_start("order_date").alias("month"))
        .agg(F.sum("line_total").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return (
        months.groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
        .withColumn("cohort_size", F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since")))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def customer_timeline(sales_orders: DataFrame, service_events: DataFrame, warranty_claims: DataFrame) -> DataFrame:
    """Orders, service visits and claims of each customer, numbered in order of time.

    On one day orders come first and claims last, so a later claim on the same
    day exists exactly if the day has a claim and the event is not its last.
    """

    def events(rows: DataFrame, place: int, name: str, key: str, date: str, detail: str) -> DataFrame:
        return rows.select(
            "customer_id",
            F.lit(place).alias("_place"),
            F.lit(name).alias("event_type"),
            F.col(key).alias("event_id"),
            F.col(date).alias("event_date"),
            F.col(detail).alias("detail"),
        ).where(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())

    found = (
        events(distinct_headers(sales_orders), 0, "order", "order_id", "order_date", "status")
        .unionByName(events(service_events, 1, "service", "service_id", "service_date", "service_type"))
        .unionByName(events(warranty_claims, 2, "claim", "claim_id", "claim_date", "claim_reason"))
    )
    day = ["customer_id", "event_date"]
    in_order = Window.partitionBy("customer_id").orderBy("event_date")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    days = (
        found.groupBy(*day)
        .agg(F.count(F.lit(1)).alias("_events"), F.count_if(F.col("_place") == 2).alias("_claims"))
        .withColumns(
            {
                "_before": F.sum("_events").over(in_order) - F.col("_events"),
                "_previous": F.lag("event_date").over(in_order),
                "_next_claim": F.min(F.when(F.col("_claims") > 0, F.col("event_date"))).over(later),
            }
        )
    )
    number = F.row_number().over(Window.partitionBy(*day).orderBy("_place", "event_id", "detail"))
    claim_today = (F.col("_claims") > 0) & (F.col("_number") < F.col("_events"))
    return (
        found.join(days, day)
        .withColumn("_number", number)
        .select(
            "customer_id",
            (F.col("_before") + F.col("_number")).alias("event_no"),
            "event_type",
            "event_id",
            "event_date",
            "detail",
            F.when(F.col("_number") > 1, 0).otherwise(F.date_diff("event_date", "_previous")).alias("days_since_previous"),
            F.when(claim_today, 0).otherwise(F.date_diff("_next_claim", "event_date")).alias("days_to_next_claim"),
        )
    )


def note_terms_before_claims(service_events: DataFrame, warranty_claims: DataFrame, within_days: int = 90) -> DataFrame:
    """How often the visits whose notes hold a word are followed by a claim, against all visits with notes.

    Words are runs of letters and digits in any script, in lower case.  The
    empty word stands for every visit while counting, which gives the overall share in the same pass.
    """
    ensure_checkpoint_dir(service_events.sparkSession)
    pair = ["customer_id", "product_id"]
    visits = service_events.select(*pair, F.col("service_date").alias("date"), "notes").dropna()
    claims = warranty_claims.select(*pair, F.col("claim_date").alias("date")).dropna().distinct()
    later = Window.partitionBy(*pair).orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    next_claims = (
        visits.select(*pair, "date", F.lit(None).cast("date").alias("claim"))
        .unionByName(claims.withColumn("claim", F.col("date")))
        .groupBy(*pair, "date")
        .agg(F.max("claim").alias("claim"))
        .withColumn("next_claim", F.min("claim").over(later))
        .where(F.date_diff("next_claim", "date") <= within_days)
        .select(*pair, "date", F.lit(1).alias("followed"))
    )
    words = F.transform(F.regexp_extract_all("notes", F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)
    counts = (
        visits.join(next_claims, [*pair, "date"], "left")
        .select("followed", F.explode(F.array_distinct(F.concat(words, F.array(F.lit(""))))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("visits"), F.count("followed").alias("visits_with_claim"))
        .checkpoint()
    )
    share = F.col("visits_with_claim") / F.col("visits")
    usual = counts.where("term = ''").select(share).scalar()
    return counts.where("term != ''").select("term", "visits", "visits_with_claim", F.try_divide(share, usual).alias("lift"))
