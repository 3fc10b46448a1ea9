"""The sales metrics layer: four measures by any product, store, date or fact dimension.

``metric_query`` is the one entry point.  It takes measure and dimension
names, joins only the lookups the request needs (many-to-one, left, so a
grand total never depends on which dimensions are asked for), filters and
aggregates.  Order counts are exact distinct counts recomputed at the
requested grain, because they do not add up across products or stores.

Date attributes are computed from the order date itself, guarded by the
calendar's range: a sale dated outside the calendar keeps its revenue under
NULL date attributes, exactly as a left join to the date dimension would,
without a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import exprs
from starmart.plans.calendar import CALENDAR_END, CALENDAR_START, calendar_columns


def _sum_revenue() -> Column:
    return F.sum("line_total")


def _distinct_orders() -> Column:
    return F.countDistinct("order_id")


def _order_value() -> Column:
    return F.try_divide(_sum_revenue().cast("double"), _distinct_orders())


# Measure name -> aggregate expression over sales lines.  Names in pairs are synonyms.
MEASURES: dict[str, Callable[[], Column]] = {
    "sales_revenue": _sum_revenue,
    "total_revenue": _sum_revenue,
    "quantity_sold": lambda: F.sum("quantity").cast("long"),
    "total_units": lambda: F.sum("quantity").cast("long"),
    "orders_count": _distinct_orders,
    "distinct_orders": _distinct_orders,
    "avg_order_value": lambda: _order_value(),
    "average_order_value": lambda: _order_value(),
}

STANDARD_MEASURES = ("sales_revenue", "quantity_sold", "orders_count", "avg_order_value")

FACT_DIMENSIONS = ("order_date", "payment_method", "status", "product_id", "store_id", "customer_id")
PRODUCT_DIMENSIONS = ("model_name", "category", "size", "speed_rating")
STORE_DIMENSIONS = ("region", "state", "store_type", "store_name")
DATE_DIMENSIONS = ("date_key", "year", "quarter", "month", "month_name", "day_of_week", "day_name", "is_weekend")

# Business names for dimensions.
ALIASES: dict[str, str] = {
    "product_category": "category",
    "product_model": "model_name",
    "store_region": "region",
    "store_state": "state",
    "order_year": "year",
    "order_month": "month",
}


@dataclass(frozen=True)
class SalesModel:
    """Sales lines (order lines joined to headers) with their product and store lookups."""

    lines: DataFrame
    products: DataFrame
    stores: DataFrame
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END

    def source_of(self, name: str) -> str:
        base = ALIASES.get(name, name)
        if base in FACT_DIMENSIONS:
            return "fact"
        if base in PRODUCT_DIMENSIONS:
            return "product"
        if base in STORE_DIMENSIONS:
            return "store"
        if base in DATE_DIMENSIONS:
            return "date"
        raise KeyError(f"unknown dimension {name!r}")


def _date_column(model: SalesModel, base: str) -> Column:
    d = F.col("order_date")
    inside = exprs.in_date_range(d, model.calendar_start, model.calendar_end)
    return F.when(inside, calendar_columns(d)[base])


def _year_range_predicate(model: SalesModel, base: str, value: Any) -> Column | None:
    """A range predicate on ``order_date`` equivalent to ``year = value``, so it reaches the scan."""
    if base == "year" and isinstance(value, int):
        return exprs.year_range("order_date", value) & exprs.within_dates(
            "order_date", model.calendar_start, model.calendar_end
        )
    return None


def metric_query(
    model: SalesModel,
    measures: Sequence[str] = STANDARD_MEASURES,
    by: Sequence[str] = (),
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Measures by dimensions, with an optional filter on dimension values.

    ``where`` maps a dimension name to a value (equality; ``None`` selects
    NULL) or to a callable that turns the dimension column into a predicate.
    Output columns are the ``by`` names followed by the measure names.  With
    no ``by`` the result is exactly one row, even when no line matches.
    """
    where = dict(where or {})
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise KeyError(f"unknown measures {unknown}; known: {sorted(MEASURES)}")
    names = list(dict.fromkeys([*by, *where]))
    sources = {n: model.source_of(n) for n in names}

    df = model.lines
    if "product" in sources.values():
        need = sorted({ALIASES.get(n, n) for n, s in sources.items() if s == "product"})
        df = df.join(model.products.select("product_id", *need), "product_id", "left")
    if "store" in sources.values():
        need = sorted({ALIASES.get(n, n) for n, s in sources.items() if s == "store"})
        df = df.join(model.stores.select("store_id", *need), "store_id", "left")

    def dim(name: str) -> Column:
        base = ALIASES.get(name, name)
        if sources[name] == "date":
            return _date_column(model, base)
        return F.col(base)

    for name, cond in where.items():
        c = dim(name)
        if callable(cond):
            df = df.where(cond(c))
        elif cond is None:
            df = df.where(c.isNull())
        else:
            pushed = _year_range_predicate(model, ALIASES.get(name, name), cond) if sources[name] == "date" else None
            df = df.where(pushed if pushed is not None else (c == F.lit(cond)))

    aggs = [MEASURES[m]().alias(m) for m in measures]
    if by:
        return df.groupBy(*[dim(n).alias(n) for n in by]).agg(*aggs)
    return df.agg(*aggs)


MOST_DIMENSIONS = 3


def answer_requests(model: SalesModel, requests: Sequence[Mapping[str, Any]], as_of: dt.date) -> DataFrame:
    """Answer several saved requests in one pass over the sales lines: ``request, dim_1, dim_2, dim_3, measure, value``.

    A request is a mapping with ``request`` (its name), ``measures``, and optionally
    ``by`` (up to three dimensions) and ``months`` or ``days``, the length of
    the period that ends the day before ``as_of``.  Unknown names raise ``KeyError`` before anything runs.

    Every line is listed under each request whose period holds it, with that
    request's dimensions, and all are grouped together.
    """
    model = replace(model, calendar_start=dt.date.min, calendar_end=dt.date.max)
    today = exprs.date_literal(as_of)
    dimensions = {name for request in requests for name in request.get("by", ())}
    lines = model.lines
    for source, lookup, key in (("product", model.products, "product_id"), ("store", model.stores, "store_id")):
        need = sorted({ALIASES.get(n, n) for n in dimensions if model.source_of(n) == source})
        if need:
            lines = lines.join(lookup.select(key, *need), key, "left")

    def dim(name: str) -> Column:
        base = ALIASES.get(name, name)
        return _date_column(model, base) if model.source_of(name) == "date" else F.col(base)

    listed, wanted = [], []
    for request in requests:
        name, by, measures = request["request"], list(request.get("by", ())), list(request["measures"])
        unknown = set(request) - {"request", "measures", "by", "months", "days"}
        if unknown or len(by) > MOST_DIMENSIONS:
            raise ValueError(f"request {name!r}: unknown settings {sorted(unknown)} or over {MOST_DIMENSIONS} dimensions")
        if missing := [m for m in measures if m not in MEASURES]:
            raise KeyError(f"unknown measures {missing}; known: {sorted(MEASURES)}")
        inside = F.lit(True)
        if "months" in request or "days" in request:
            since = F.add_months(today, -request["months"]) if "months" in request else F.date_sub(today, request["days"])
            inside = (F.col("order_date") >= since) & (F.col("order_date") < today)
        values = [dim(n).cast("string") for n in by] + [F.lit(None).cast("string")] * (MOST_DIMENSIONS - len(by))
        listed.append(F.when(inside, F.struct(F.lit(name).alias("request"), *[v.alias(f"dim_{k}") for k, v in enumerate(values, 1)])))
        wanted.append((name, not by, measures))

    facts = ("order_id", "line_total", "quantity")
    each = lines.select(*facts, F.explode(F.array_compact(F.array(*listed))).alias("_of")).select("_of.*", *facts)
    # a request without dimensions has one answer even when no line matches
    totals = [name for name, total, _ in wanted if total]
    if totals:
        one = model.lines.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, totals))).alias("request"))
        each = each.unionByName(one, allowMissingColumns=True)
    used = list(dict.fromkeys(m for *_, measures in wanted for m in measures))
    keys = ["request", *[f"dim_{k}" for k in range(1, MOST_DIMENSIONS + 1)]]
    found = each.groupBy(*keys).agg(*[MEASURES[m]().cast("double").alias(m) for m in used])
    asked = F.coalesce(
        *[F.when(F.col("request") == name, F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])) for name, _, measures in wanted]
    )
    return found.select(*keys, F.inline(asked))
