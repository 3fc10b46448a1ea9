"""Ready-to-run jobs over a data set folder.

Every job takes a ``SparkSession`` and the folder holding the raw extracts
(``{base_dir}/{table}.parquet``) and returns a lazy ``DataFrame``; nothing is
collected.  Further parameters have defaults for the retail data: the
calendar spans 2022-01-01 to 2025-01-01, sales questions look at 2024, and
tire questions look back from 2025-01-01.  The command line can set them too.  Jobs that store tables write them
under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from starmart.functions import exprs
from starmart.operators.order_totals import finalize_order_headers as _finalize_headers
from starmart.operators.order_totals import order_totals as _order_totals
from starmart.operators.line_numbers import global_line_numbers as _global_line_numbers
from starmart.plans import analyses, audit, claims, cube, identity, journeys, metrics, models, reports, star, telemetry, tires, usage, views, wear
from starmart.plans.analysis_tables import store_analysis_tables
from starmart.plans.calendar import CALENDAR_END, CALENDAR_START, build_calendar
from starmart.sources import generate, schemas, share
from starmart.sources.generate import sales_for_catalog
from starmart.sources.store import replace_table
from starmart.sources.tables import Tables
from starmart.sources.tables import row_counts as _row_counts

SALES_YEAR = 2024
TREND_AS_OF = dt.date(2024, 12, 31)
WEAR_AS_OF = dt.datetime(2025, 1, 1)
TODAY = dt.date(2025, 1, 1)

# Saved sales questions: recent months by category, recent days by region, and everything.
SALES_QUESTIONS = (
    {
        "request": "year",
        "measures": ["total_revenue", "distinct_orders"],
        "by": ["order_year", "order_month", "product_category"],
        "months": 12,
    },
    {
        "request": "quarter",
        "measures": ["total_units", "average_order_value"],
        "by": ["store_region", "store_state"],
        "days": 90,
    },
    {"request": "all", "measures": ["total_revenue", "total_units", "distinct_orders", "average_order_value"]},
)


def _lines(t: Tables) -> DataFrame:
    return star.sales_lines(t.sales_order_items, t.sales_orders)


def _model(t: Tables) -> metrics.SalesModel:
    return metrics.SalesModel(_lines(t), t.products, t.stores)


# --- star schema -----------------------------------------------------------


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order line with a header, carrying the header fields and the order total."""
    t = Tables(spark, base_dir)
    return star.fact_sales(t.sales_order_items, t.sales_orders)


def fact_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct reading with its calendar date; values are kept as delivered."""
    return star.fact_telemetry(Tables(spark, base_dir).tire_telemetry)


def monthly_sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per year, month and category for sales whose product and date have dimension rows."""
    t = Tables(spark, base_dir)
    return star.monthly_sales_by_category(_lines(t), t.products)


def claim_rate_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rate for every catalog product, labelled by model name and category."""
    t = Tables(spark, base_dir)
    return star.claim_rate_by_model(t.products, _lines(t), t.warranty_claims)


def tread_wear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean tread depth per model, category and month of reading, for known products."""
    t = Tables(spark, base_dir)
    return star.tread_wear_trend(t.tire_telemetry, t.products)


def publish_star_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the star schema under fixed SQL names and report each view's row count."""
    return views.publish_star_views(spark, base_dir)


# --- metrics ---------------------------------------------------------------


def metrics_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four sales measures over all sales lines, as one row."""
    return metrics.metric_query(_model(Tables(spark, base_dir)))


def metrics_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales measures by product category; lines of unknown products fall under NULL."""
    return metrics.metric_query(_model(Tables(spark, base_dir)), by=["category"])


def metrics_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales measures by tire model name, SKUs of one model pooled; unknown products under NULL."""
    return metrics.metric_query(_model(Tables(spark, base_dir)), by=["model_name"])


def metrics_by_region_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales measures by store region and state; NULL or unknown stores under NULL."""
    return metrics.metric_query(_model(Tables(spark, base_dir)), by=["region", "state"])


def metrics_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales measures by store type; NULL or unknown stores under NULL."""
    return metrics.metric_query(_model(Tables(spark, base_dir)), by=["store_type"])


def metrics_by_year_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales measures by calendar year and quarter; sales dated outside the calendar under NULL."""
    return metrics.metric_query(_model(Tables(spark, base_dir)), by=["year", "quarter"])


def metrics_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales measures by ISO day of week and day name; sales dated outside the calendar under NULL."""
    return metrics.metric_query(_model(Tables(spark, base_dir)), by=["day_of_week", "day_name"])


def metrics_by_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales measures by payment method and order status, straight from the sales fact."""
    return metrics.metric_query(_model(Tables(spark, base_dir)), by=["payment_method", "status"])


def metrics_by_alias_2024(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures for order year 2024 by product category, store region and order month."""
    return metrics.metric_query(
        _model(Tables(spark, base_dir)),
        by=["product_category", "store_region", "order_month"],
        where={"order_year": SALES_YEAR},
    )


def metric_query(
    spark: SparkSession,
    base_dir: str,
    measures: tuple[str, ...] = ("total_revenue", "total_units", "distinct_orders", "average_order_value"),
    by: tuple[str, ...] = ("product_category", "store_region"),
    since: dt.date = dt.date(SALES_YEAR, 1, 1),
    until: dt.date = dt.date(SALES_YEAR, 12, 31),
) -> DataFrame:
    """Any measures by any dimensions for orders from ``since`` to ``until``; by default 2024's by category and region."""
    return metrics.metric_query(
        _model(Tables(spark, base_dir)),
        measures=measures,
        by=by,
        where={"order_date": lambda d: exprs.within_dates(d, since, until)},
    )


def answer_metric_requests(
    spark: SparkSession, base_dir: str, requests: tuple[dict, ...] = SALES_QUESTIONS, as_of: dt.date = TODAY
) -> DataFrame:
    """Answer a list of saved sales questions in one run, each naming its measures, dimensions and period."""
    return metrics.answer_requests(_model(Tables(spark, base_dir)), requests, as_of)


def sales_cube(spark: SparkSession, base_dir: str, since: dt.date = dt.date.min) -> DataFrame:
    """Store the four sales measures for every drill-down by time, product and store; ``since`` limits a refresh to later orders."""
    t = Tables(spark, base_dir)
    return cube.refresh_cube(spark, _lines(t), t.products, t.stores, since)


# --- analyses --------------------------------------------------------------


def monthly_revenue_for_year(spark: SparkSession, base_dir: str, year: int = SALES_YEAR) -> DataFrame:
    """Monthly revenue by product category for 2024."""
    t = Tables(spark, base_dir)
    return analyses.monthly_revenue_for_year(_lines(t), t.products, year)


def revenue_trend(spark: SparkSession, base_dir: str, as_of: dt.date = TREND_AS_OF, months: int = 12) -> DataFrame:
    """Monthly revenue per catalog category over the twelve months of 2024, empty months as zero, with month-on-month change."""
    t = Tables(spark, base_dir)
    return analyses.revenue_trend(_lines(t), t.products, as_of, months)


def top_claim_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the highest warranty claims per hundred orders; NULL rates last, ties by product id."""
    t = Tables(spark, base_dir)
    return analyses.top_claim_rates(t.products, _lines(t), t.warranty_claims, 10)


def abnormal_wear(spark: SparkSession, base_dir: str, as_of: dt.datetime = WEAR_AS_OF, days: int = 90) -> DataFrame:
    """Tread lost per 30 days per model over the 90 days to 2025-01-01, flagging models more than 2 standard deviations above the rest."""
    t = Tables(spark, base_dir)
    return analyses.abnormal_wear(t.tire_telemetry, t.products, as_of, days, 2.0)


def seasonal_wear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tread per model and month of year, and its ratio to the model's reading-weighted mean."""
    t = Tables(spark, base_dir)
    return analyses.seasonal_wear(t.tire_telemetry, t.products)


def revenue_contribution(spark: SparkSession, base_dir: str, year: int = SALES_YEAR) -> DataFrame:
    """Revenue, share and rank of each region in 2024's total, and of each store within its region."""
    t = Tables(spark, base_dir)
    return analyses.revenue_contribution(_lines(t), t.stores, year)


def pressure_vs_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation across products of mean tire pressure with claim rate, and the fitted slope."""
    t = Tables(spark, base_dir)
    return analyses.pressure_vs_claims(t.products, _lines(t), t.warranty_claims, t.tire_telemetry)


def claim_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each product's claim rate with seven candidate factors, one row per factor."""
    t = Tables(spark, base_dir)
    return analyses.claim_factors(t.products, _lines(t), t.warranty_claims, t.tire_telemetry, t.service_events)


# --- reports ---------------------------------------------------------------


def customer_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and first and last order date per buying customer, and whether the account exists."""
    t = Tables(spark, base_dir)
    return reports.customer_sales_summary(_lines(t), t.customers)


def revenue_by_loyalty_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, orders and buying customers by the customer's loyalty tier and segment."""
    t = Tables(spark, base_dir)
    return reports.revenue_by_loyalty_segment(_lines(t), t.customers)


def refund_cancel_rates_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and cancellation and refund rates per store id found on the headers, NULL included."""
    t = Tables(spark, base_dir)
    return reports.refund_cancel_rates_by_store(t.sales_orders, t.stores)


def claims_by_reason_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count, total and mean reimbursement by claim reason and resolution (NULL resolution is pending)."""
    return reports.claims_by_reason_resolution(Tables(spark, base_dir).warranty_claims)


def monthly_reimbursements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, approvals, pending claims and reimbursement paid per month of claim date."""
    return reports.monthly_reimbursements(Tables(spark, base_dir).warranty_claims)


def service_visits_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service visits and distinct serviced customers by store type and service type."""
    t = Tables(spark, base_dir)
    return reports.service_visits_by_store_type(t.service_events, t.stores)


def store_rolling_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per store with its total over the trailing 90 calendar days."""
    return reports.store_rolling_revenue(_lines(Tables(spark, base_dir)), 90)


def yoy_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue per category with the previous year's revenue and the change in percent."""
    t = Tables(spark, base_dir)
    return reports.yoy_revenue_by_category(_lines(t), t.products)


def top_stores_per_region(spark: SparkSession, base_dir: str, year: int = SALES_YEAR, top: int = 3) -> DataFrame:
    """The three highest-revenue stores of each region in 2024; ties by store id."""
    t = Tables(spark, base_dir)
    return reports.top_stores_per_region(_lines(t), t.stores, year, top)


def weekend_vs_weekday_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, orders and average order value on weekend days versus weekdays."""
    return reports.weekend_vs_weekday_revenue(_lines(Tables(spark, base_dir)))


def product_pair_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together: orders holding both of each pair, and the lift over chance."""
    return reports.product_pair_affinity(_lines(Tables(spark, base_dir)))


def claim_after_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each claim, the customer's first purchase date of that product and the days since it."""
    t = Tables(spark, base_dir)
    return reports.claim_after_purchase(_lines(t), t.warranty_claims)


def service_before_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each warranty claim, the same customer's visits for the same product in the 30 days up to it."""
    t = Tables(spark, base_dir)
    return reports.service_before_claim(t.warranty_claims, t.service_events, 30)


# --- telemetry -------------------------------------------------------------


def telemetry_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and mean and minimum sensor values per product and reading date."""
    return telemetry.telemetry_daily_rollup(Tables(spark, base_dir).tire_telemetry)


def tire_replacement_due(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mounted tires whose latest measured tread is at or below 4/32 inch."""
    return telemetry.tire_replacement_due(Tables(spark, base_dir).tire_telemetry)


def tread_wear_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-tire least-squares fit of tread on time, and the projected day tread reaches 2/32 inch."""
    return telemetry.tread_wear_projection(Tables(spark, base_dir).tire_telemetry)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, late readings and the largest delay in hours, per month of reading."""
    return telemetry.late_arrival_report(Tables(spark, base_dir).tire_telemetry)


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries, distinct readings, readings delivered more than once and extra deliveries per position."""
    return telemetry.redelivery_report(Tables(spark, base_dir).tire_telemetry)


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting customers per month of reading."""
    return telemetry.approx_distinct_customers_by_month(Tables(spark, base_dir).tire_telemetry)


def approx_pressure_percentiles_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tire pressure per product from a quantile sketch."""
    return telemetry.approx_pressure_percentiles_by_product(Tables(spark, base_dir).tire_telemetry)


def approx_top_customers_by_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers sending at least 1 % of all readings, with their reading counts."""
    return telemetry.top_customers_by_readings(Tables(spark, base_dir).tire_telemetry)


def stratified_telemetry_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable 1 % sample of distinct readings, drawn separately within every product."""
    return telemetry.stratified_telemetry_sample(Tables(spark, base_dir).tire_telemetry, 0.01, seed=7)


def clean_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one clean readings table, and beside it the delivered values of repaired readings; return the clean one."""
    readings = Tables(spark, base_dir).tire_telemetry
    replace_table(spark, "telemetry.replaced_readings", tires.replaced_readings(readings))
    return replace_table(spark, "telemetry.clean_readings", tires.clean_readings(readings))


def trailing_usage_by_model(spark: SparkSession, base_dir: str, since: dt.date = dt.date.min) -> DataFrame:
    """Store every model's tire usage over the 90 days before each day; ``since`` limits a refresh to later readings."""
    t = Tables(spark, base_dir)
    return usage.refresh_trailing_usage(spark, t.tire_telemetry, t.products, since)


def rotation_interval_by_tire(spark: SparkSession, base_dir: str, as_of: dt.date = TODAY) -> DataFrame:
    """Days and miles between rotations of every mounted tire, overdue ones marked."""
    t = Tables(spark, base_dir)
    return tires.rotation_intervals(t.tire_telemetry, t.service_events, as_of)


def tire_life_report(spark: SparkSession, base_dir: str, as_of: dt.date = TODAY) -> DataFrame:
    """Service life, miles driven, tread lost and warranty claims of every tire from mounting to removal."""
    t = Tables(spark, base_dir)
    return tires.tire_lives(t.tire_mounts, t.tire_telemetry, t.warranty_claims, as_of)


def tire_survival_by_model(spark: SparkSession, base_dir: str, as_of: dt.date = TODAY) -> DataFrame:
    """Share of each model's tires still in service at every age, tires not yet removed allowed for."""
    t = Tables(spark, base_dir)
    return tires.tire_survival(t.tire_mounts, t.products, as_of)


def replacement_demand_by_store(spark: SparkSession, base_dir: str, as_of: dt.date = TODAY) -> DataFrame:
    """Tires in service and how many each store can expect to replace in the next 30, 60 and 90 days, per category."""
    t = Tables(spark, base_dir)
    return tires.replacement_demand(t.tire_mounts, t.products, t.service_events, as_of)


def abnormal_wear_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Since when and for how long tire models wear abnormally fast, by a check at every month's start."""
    t = Tables(spark, base_dir)
    return wear.abnormal_wear_spells(t.tire_telemetry, t.tire_mounts, t.products)


def service_effect_on_wear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tread wear of the same tires in the 90 days before and after each kind of service visit."""
    t = Tables(spark, base_dir)
    return wear.service_effect(t.service_events, t.tire_telemetry, t.tire_mounts)


# --- warranty claims ---------------------------------------------------------


def warranty_claim_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid claims without a fitted tire, above list price, denied, or soon after another one."""
    t = Tables(spark, base_dir)
    return claims.review_claims(t.warranty_claims, t.tire_mounts, t.products)


def claim_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known about each customer's tires at every quarter's start, and whether a warranty claim followed."""
    t = Tables(spark, base_dir)
    return claims.training_table(t.tire_telemetry, t.service_events, t.warranty_claims)


# --- customers over time ---------------------------------------------------


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each month's new buyers buy again in every later month, and what they spend."""
    return journeys.cohort_retention(_lines(Tables(spark, base_dir)))


def customer_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's orders, service visits and claims in order of time, with the days to the next claim."""
    t = Tables(spark, base_dir)
    return journeys.customer_timeline(t.sales_orders, t.service_events, t.warranty_claims)


def note_terms_before_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words in technicians' notes that are followed by a warranty claim within 90 days more often than usual."""
    t = Tables(spark, base_dir)
    return journeys.note_terms_before_claims(t.service_events, t.warranty_claims)


# --- audits ----------------------------------------------------------------


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored row count of each of the eight raw tables."""
    return _row_counts(Tables(spark, base_dir).as_dict())


def key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL keys, repeated key values and the rows beyond the first for them, per table."""
    return audit.key_audit(Tables(spark, base_dir).as_dict())


def orphan_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of dangling references per documented relationship, child rows counted as stored."""
    return audit.orphan_audit(Tables(spark, base_dir).as_dict())


def order_line_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per header status: headers, headers without lines, and lines carried by headers of that status."""
    t = Tables(spark, base_dir)
    return audit.order_line_coverage(t.sales_orders, t.sales_order_items)


def quarantine_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dangling-reference rows to a quarantine table and return the stored table."""
    return replace_table(spark, "quarantine.orphans", audit.quarantine_orphans(Tables(spark, base_dir).as_dict()))


# --- loading and order money -----------------------------------------------


def conform_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer extract under its declared schema, the omitted home country filled with its default."""
    return Tables(spark, base_dir).customers


def build_calendar_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date dimension over the default span (it reads no extract)."""
    return build_calendar(spark, CALENDAR_START, CALENDAR_END)


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtotal, discount, tax, shipping and total for every order id found on the lines."""
    return _order_totals(Tables(spark, base_dir).sales_order_items)


def finalize_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the finished header table and return it as stored."""
    t = Tables(spark, base_dir)
    return replace_table(spark, "finished.sales_orders", _finalize_headers(t.sales_orders, t.sales_order_items))


def demo_sales_for_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store three years of demonstration orders and lines for the given customers, stores and catalog; return the lines."""
    t = Tables(spark, base_dir)
    headers, lines = sales_for_catalog(spark, t.customers, t.stores, t.products)
    stored = replace_table(spark, "demo_sales.sales_order_items", lines)
    replace_table(spark, "demo_sales.sales_orders", _finalize_headers(headers, stored))
    return stored


def gen_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three years of demonstration tire readings for the given customers and catalog."""
    t = Tables(spark, base_dir)
    return generate.gen_telemetry(t.customers, t.products)


def gen_service_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three years of demonstration service visits for the given customers, catalog and stores."""
    t = Tables(spark, base_dir)
    return generate.gen_service_events(t.customers, t.products, t.stores)


def gen_warranty_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three years of demonstration warranty claims for the given customers and catalog."""
    t = Tables(spark, base_dir)
    return generate.gen_warranty_claims(t.customers, t.products)


def build_demo_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a complete demonstration data set around the given customers, stores and catalog; report row counts."""
    t = Tables(spark, base_dir)
    return generate.build_demo_dataset(t.customers, t.stores, t.products)


def shareable_demo_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a copy of the customers' tables that names nobody; return its customers.

    The secret behind the customer keys is read from the environment variable ``STARMART_COPY_SECRET``.
    Without one, each run makes up its own, and its keys fit no other copy.
    """
    secret = os.environ.get("STARMART_COPY_SECRET", "").encode() or secrets.token_bytes(32)
    return share.store_shareable_copy(Tables(spark, base_dir), secret)


def global_line_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number every order line 1..N by order id, then line id (code-point order); NULL order ids first."""
    return _global_line_numbers(Tables(spark, base_dir).sales_order_items)


def load_core_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the eight extracts under their declared schemas plus the calendar; report stored counts."""
    t = Tables(spark, base_dir)
    stored = {name: replace_table(spark, f"core.{name}", t[name]) for name in schemas.EXTRACTS}
    stored["calendar"] = replace_table(spark, "core.calendar", build_calendar(spark, CALENDAR_START, CALENDAR_END))
    return _row_counts(stored)


def load_analysis_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all tables laid out for analyses in the database ``analysis``, which any job then takes as its folder; report counts."""
    return _row_counts(store_analysis_tables(Tables(spark, base_dir)))


# --- identity and models ---------------------------------------------------


def customer_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account: the smallest customer id of its group and the group's size."""
    return identity.customer_identity_groups(Tables(spark, base_dir).customers)


def merge_customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one record per person and a table from every account to the kept one; return the records."""
    t = Tables(spark, base_dir)
    ids = replace_table(spark, "merged.customer_ids", identity.kept_ids(t.customers))
    return replace_table(spark, "merged.customers", identity.merged_customers(t.customers, t.sales_orders, ids))


def claim_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim probability for every customer-product pair seen in the readings."""
    t = Tables(spark, base_dir)
    return models.claim_risk_model(t.tire_telemetry, t.warranty_claims)


def wear_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage profiles of mounted tires: k-means over wear rate, pressure, speed and road mix."""
    t = Tables(spark, base_dir)
    return models.wear_clusters(t.tire_telemetry, t.products)


def demand_forecast_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly units and revenue per product category for the three months after the last month of sales."""
    t = Tables(spark, base_dir)
    return models.demand_forecast(_lines(t), t.products, 3)


# --- added reports ---------------------------------------------------------


def warranty_cost_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold, claims and reimbursement per tire model and category, with claims and cost per unit."""
    t = Tables(spark, base_dir)
    return reports.warranty_cost_by_model(t.products, _lines(t), t.warranty_claims)


def service_attach_rate_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each store's orders whose customer came back to the same store for service within 90 days."""
    t = Tables(spark, base_dir)
    return reports.service_attach_rate_by_store(_lines(t), t.service_events, 90)


def repeat_purchase_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each segment's buying customers who order again within 365 days of their first order."""
    t = Tables(spark, base_dir)
    return reports.repeat_purchase_rate_by_segment(_lines(t), t.customers, 365)


def low_pressure_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each warranty claim, the first day the customer's tires of that product read below 28 psi, and the lead in days."""
    t = Tables(spark, base_dir)
    return telemetry.low_pressure_lead_time(t.tire_telemetry, t.warranty_claims)


def claim_rate_by_pressure_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customer-product pairs with a warranty claim, by the pair's mean tire pressure band."""
    t = Tables(spark, base_dir)
    return telemetry.claim_rate_by_pressure_band(t.tire_telemetry, t.warranty_claims)


def claim_rate_by_road_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customer-product pairs with a warranty claim, by the road condition the pair reads most often."""
    t = Tables(spark, base_dir)
    return telemetry.claim_rate_by_road_mix(t.tire_telemetry, t.warranty_claims)
