"""Order money: roll lines up into header totals and write them onto the headers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.exprs import money_round
from starmart.operators.dedupe import distinct_headers
from starmart.sources import schemas

DISCOUNT_RATE = Decimal("0.05")
TAX_RATE = Decimal("0.07")
SHIPPING = Decimal("9.99")

AMOUNTS = ("subtotal", "discount", "tax", "shipping", "total")


def amounts_from_subtotal(s: Column) -> dict[str, Column]:
    """The five header amounts from a line subtotal ``s``, as exact decimals.

    The discount is rounded to cents before tax is charged on the discounted
    amount; the total is rounded once from the unrounded tax, so it can differ
    by a cent from the sum of the rounded parts.  A NULL subtotal gives NULL
    amounts except shipping.
    """
    discount = money_round(s * F.lit(DISCOUNT_RATE))
    net = s - discount
    return {
        "subtotal": s.cast(schemas.MONEY),
        "discount": discount.cast(schemas.MONEY),
        "tax": money_round(net * F.lit(TAX_RATE)).cast(schemas.MONEY),
        "shipping": F.lit(SHIPPING).cast(schemas.MONEY),
        "total": money_round(net * F.lit(Decimal(1) + TAX_RATE) + F.lit(SHIPPING)).cast(schemas.MONEY),
    }


def order_totals(sales_order_items: DataFrame) -> DataFrame:
    """Subtotal, discount, tax, shipping and total for every order id found on the lines.

    One partial-then-final aggregate on ``order_id``; a huge order is combined
    map-side before the shuffle.
    """
    s = F.col("_subtotal")
    amounts = amounts_from_subtotal(s)
    return (
        sales_order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("_subtotal"))
        .select("order_id", *[amounts[a].alias(a) for a in AMOUNTS])
    )


def update_from(target: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of the ``target`` rows whose ``key`` matches ``source``; keep the rest.

    A matched row takes the source value even when it is NULL; an unmatched
    row keeps its own.  ``source`` must hold one row per key.  The result is a
    new DataFrame: write it to a new location rather than over its input.
    """
    src = source.select(
        key, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    )
    joined = target.join(src, key, "left")
    out = []
    for name in target.columns:
        if name in columns:
            out.append(
                F.when(F.col("_matched"), F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name)
            )
        else:
            out.append(F.col(name))
    return joined.select(*out)


def finalize_order_headers(sales_orders: DataFrame, sales_order_items: DataFrame) -> DataFrame:
    """Distinct order headers with their five amounts filled from their lines.

    Headers without lines keep 0.00 in every amount, shipping included; lines
    of unknown orders are ignored.  Output follows the declared header schema.
    """
    zero = F.lit(Decimal("0.00")).cast(schemas.MONEY)
    headers = distinct_headers(sales_orders).select(
        *[F.col(c) for c in schemas.SALES_ORDERS.fieldNames()],
        *[zero.alias(a) for a in AMOUNTS],
    )
    filled = update_from(headers, order_totals(sales_order_items), "order_id", list(AMOUNTS))
    return filled.select(*schemas.ORDER_HEADERS.fieldNames())
