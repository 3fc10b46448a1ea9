"""A single key holding a third of all rows: work stays split across tasks and results stay exact."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from starmart.operators.line_numbers import number_rows
from starmart.plans import reports, star
from tests.helpers import m, table

ROWS = 3000


def _skewed_sales(spark):
    # Made-up sales for the test: order O-HOT holds a third of all lines.
    items = []
    for i in range(ROWS):
        order = "O-HOT" if i % 3 == 0 else f"O-{i:05d}"
        items.append(
            {"order_item_id": f"L{i:05d}", "order_id": order, "product_id": f"P{i % 7}", "quantity": 1, "line_total": m("1.00")}
        )
    orders = [{"order_id": "O-HOT"}] + [{"order_id": f"O-{i:05d}"} for i in range(ROWS) if i % 3]
    return table(spark, "sales_order_items", items), table(spark, "sales_orders", orders)


def test_line_numbering_splits_a_hot_order(spark):
    items, _ = _skewed_sales(spark)
    order = [F.col("order_id").asc_nulls_first(), F.col("order_item_id").asc_nulls_first()]
    numbered = number_rows(items, order, partitions=8)
    sizes = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < ROWS / 3
    assert sorted(r["line_number"] for r in numbered.collect()) == list(range(1, ROWS + 1))


def test_pair_affinity_is_exact_with_a_hot_order(spark):
    items, orders = _skewed_sales(spark)
    got = {
        (r["product_a"], r["product_b"]): r["orders_together"]
        for r in reports.product_pair_affinity(star.sales_lines(items, orders)).collect()
    }
    baskets: dict[str, set] = {}
    for r in items.collect():
        baskets.setdefault(r["order_id"], set()).add(r["product_id"])
    expected = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    assert got == dict(expected)
