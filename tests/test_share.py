"""The shareable copy: keys need the secret, rare traits are gone, and nothing else is lost."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

from pyspark.sql import functions as F

from starmart.sources.share import SHARED_FACTS, TRAITS, blank_rare_traits, customer_key, store_shareable_copy
from starmart.sources.tables import Tables

SECRET = b"made up for this test"


def _blanked(rows: list[tuple], least: int) -> list[tuple]:
    rows = [list(r) for r in rows]
    for step in range(len(TRAITS)):
        alike = Counter(map(tuple, rows))
        for r in [r for r in rows if alike[tuple(r)] < least]:
            r[step] = None
    return [tuple(r) for r in rows]


def test_keys_follow_the_secret(spark):
    ids = spark.createDataFrame([("A",), ("B",), ("A",), (None,)], "customer_id string")
    keys = [r[0] for r in ids.select(customer_key(SECRET)("customer_id")).collect()]
    assert keys == [v and hmac.new(SECRET, v.encode(), hashlib.sha256).hexdigest()[:32] for v in ("A", "B", "A", None)]
    assert ids.select(customer_key(b"other")("customer_id")).first()[0] != keys[0]


def test_rare_traits_are_blanked_step_by_step(spark, data_root):
    for folder in ("odd", "sf0.01"):
        people = Tables(spark, f"{data_root}/{folder}").customers.withColumn("signup_year", F.year("signup_date"))
        found = Counter(tuple(r) for r in blank_rare_traits(people).select(*TRAITS).collect())
        assert found == Counter(_blanked([tuple(r) for r in people.select(*TRAITS).collect()], 10))
        assert all(n >= 10 for traits, n in found.items() if any(v is not None for v in traits))


def test_copy_keeps_rows_and_tells_no_ids(spark, data_root):
    tables = Tables(spark, f"{data_root}/odd")
    customers = store_shareable_copy(tables, SECRET)
    assert customers.columns == ["customer_key", "segment", "loyalty_tier", "home_state", "signup_year"]
    assert customers.count() == tables.customers.count()
    assert customers.where("customer_key IS NULL").isEmpty()
    keyed = customer_key(SECRET)
    for name in SHARED_FACTS:
        copy = spark.table(f"shareable.{name}")
        assert not {"customer_id", "notes"} & set(copy.columns)
        given = tables[name].withColumn("customer_id", keyed("customer_id")).withColumnRenamed("customer_id", "customer_key").drop("notes")
        assert copy.exceptAll(given).isEmpty() and copy.count() == given.count()
