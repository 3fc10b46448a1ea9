"""Queries without reference SQL, checked against brute-force computations of the same definitions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.line_numbers import number_rows
from starmart.plans import identity
from starmart.sources.tables import Tables
from tests.helpers import table


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = re.sub(r"^\s+|\s+$", "", email).lower()
            if e:
                keys.append("e:" + e)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) == 11 and digits.startswith("1"):
                digits = digits[1:]
            if len(digits) >= 10:
                keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                union(cid, owner[k])
            else:
                owner[k] = cid
    groups = {cid: find(cid) for cid in parent}
    sizes = Counter(groups.values())
    return {cid: (g, sizes[g]) for cid, g in groups.items()}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_identity_groups_match_union_find(spark, data_root, dataset):
    customers = Tables(spark, f"{data_root}/{dataset}").customers
    expected = _union_find_groups([tuple(r) for r in customers.select("customer_id", "email", "phone").collect()])
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in identity.customer_identity_groups(customers).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_identity_links_chain(spark):
    # Made-up accounts for the test: A-B share an email, B-C a phone, D stands alone.
    customers = table(
        spark,
        "customers",
        [
            {"customer_id": "C3", "email": " Ann@X.com ", "phone": None},
            {"customer_id": "C1", "email": "ann@x.com", "phone": "(555) 123-4567"},
            {"customer_id": "C2", "email": "", "phone": "1-555-123-4567"},
            {"customer_id": "C4", "email": None, "phone": "555-1234"},
            {"customer_id": "C5", "email": None, "phone": "555-1234"},
        ],
    )
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in identity.customer_identity_groups(customers).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1), "C5": ("C5", 1)}


def test_line_numbers_do_not_depend_on_partitioning(spark, data_root):
    items = Tables(spark, f"{data_root}/odd").sales_order_items
    order = [F.col("order_id").asc_nulls_first(), F.col("order_item_id").asc_nulls_first()]
    a = {r[0]: r[1] for r in number_rows(items.repartition(7), order, partitions=3).select("order_item_id", "line_number").collect()}
    b = {r[0]: r[1] for r in number_rows(items.coalesce(1), order, partitions=11).select("order_item_id", "line_number").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def _readings(spark, data_root, dataset="sf0.01"):
    return Tables(spark, f"{data_root}/{dataset}").tire_telemetry


def test_approx_distinct_customers_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_month(spark, base).collect()}
    exact = {
        r[0]: r[1]
        for r in _readings(spark, data_root)
        .groupBy(F.trunc("reading_ts", "month"))
        .agg(F.countDistinct("customer_id"))
        .collect()
    }
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_approx_percentiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r["product_id"]: r for r in jobs.approx_pressure_percentiles_by_product(spark, base).collect()}
    values = defaultdict(list)
    for r in _readings(spark, data_root).dropDuplicates(["telemetry_id"]).select("product_id", "tire_pressure_psi").collect():
        if r[1] is not None:
            values[r[0]].append(r[1])
    assert set(got) == set(values)
    for pid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[pid]["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[pid][col]]
            assert positions, (pid, col)
            slack = 0 if n <= 100 else 0.01 * n
            assert min(abs(p - target) for p in positions) <= slack, (pid, col, n)


def test_top_customers_meet_the_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r[0]: r[1] for r in jobs.approx_top_customers_by_readings(spark, base).collect()}
    counts = Counter(
        r[0] for r in _readings(spark, data_root).dropDuplicates(["telemetry_id"]).select("customer_id").collect() if r[0] is not None
    )
    n = sum(counts.values())
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.005 * n:
            assert cid not in got
    for cid, approx in got.items():
        assert abs(approx - counts[cid]) <= 0.001 * n


def test_stratified_sample(spark, data_root):
    base = f"{data_root}/sf0.1"
    sample = jobs.stratified_telemetry_sample(spark, base)
    rows = sample.collect()
    assert len({r["telemetry_id"] for r in rows}) == len(rows)
    assert sorted(rows) == sorted(jobs.stratified_telemetry_sample(spark, base).collect())
    sizes = {r[0]: r[1] for r in _readings(spark, data_root, "sf0.1").dropDuplicates(["telemetry_id"]).groupBy("product_id").count().collect()}
    taken = Counter(r["product_id"] for r in rows)
    for pid, n in sizes.items():
        if n >= 10_000:
            assert 0.007 * n <= taken[pid] <= 0.013 * n, (pid, n, taken[pid])


def test_wear_clusters_assign_every_tire(spark, data_root):
    df = jobs.wear_clusters(spark, f"{data_root}/sf0.01")
    rows = df.select("customer_id", "product_id", "location", "cluster").collect()
    assert len(rows) == len({tuple(r[:3]) for r in rows}) > 0
    assert {r["cluster"] for r in rows} <= {0, 1, 2, 3}


def test_demand_forecast_covers_next_quarter(spark, data_root):
    df = jobs.demand_forecast_by_category(spark, f"{data_root}/sf0.01")
    rows = df.collect()
    months = sorted({r["month"] for r in rows})
    assert len(months) == 3
    assert all(r["forecast_units"] >= 0 and r["forecast_revenue"] >= 0 for r in rows)


def test_long_chains_converge_in_few_rounds(spark):
    from starmart.operators.components import connected_components

    n = 256
    nodes = spark.createDataFrame([(f"N{i:04d}",) for i in range(n)], "node string")
    # A single chain: node i shares key i with node i + 1.
    edges = spark.createDataFrame(
        [(f"N{i:04d}", f"K{i}") for i in range(n - 1)] + [(f"N{i + 1:04d}", f"K{i}") for i in range(n - 1)],
        "node string, key string",
    )
    rounds: list[int] = []
    got = connected_components(nodes, edges, progress=rounds).collect()
    assert {r["component"] for r in got} == {"N0000"}
    assert len(rounds) <= 12, rounds
