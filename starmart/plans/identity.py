"""Customer identity resolution: accounts that belong to one person.

Accounts are linked when they share a normalized email or phone number, and
links chain: the groups are the connected components of the account graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.dedupe import distinct_headers

_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def email_key(email: Column) -> Column:
    """Email with surrounding white space removed and letters lower-cased; empty gives NULL."""
    k = F.lower(F.regexp_replace(email, _EDGE_SPACE, ""))
    return F.when(F.length(k) > 0, k)


def phone_key(phone: Column) -> Column:
    """The phone's digits; an 11-digit number with a leading 1 loses it; fewer than 10 digits give NULL."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(national) >= 10, national)


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """One row per account: the smallest customer id of its group and the group's size."""
    accounts = customers.select("customer_id", "email", "phone")
    edges = accounts.select(
        "customer_id",
        F.explode(
            F.array(
                F.concat(F.lit("e:"), email_key(F.col("email"))),
                F.concat(F.lit("p:"), phone_key(F.col("phone"))),
            )
        ).alias("key"),
    )
    groups = connected_components(accounts, edges, node="customer_id", key="key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        accounts.select("customer_id")
        .join(groups, "customer_id", "left")
        .join(sizes, "component", "left")
        .select("customer_id", F.col("component").alias("group_id"), "group_size")
    )


PERSON_FIELDS = ("first_name", "last_name", "email", "phone", "loyalty_tier", "segment", "home_zip", "home_state")


def kept_ids(customers: DataFrame) -> DataFrame:
    """Every ``customer_id`` and the ``kept_id`` of its person: the smallest one."""
    return customer_identity_groups(customers).select("customer_id", F.col("group_id").alias("kept_id"))


def merged_customers(customers: DataFrame, sales_orders: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per person, each field from the account that signed up last among those that fill it.

    ``ids`` comes from ``kept_ids``.  Orders are counted per account before accounts are
    put together, so an account with a third of all orders is one row in the join.
    """
    orders = distinct_headers(sales_orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    newest = F.struct(F.col("signup_date").isNull(), -F.unix_date("signup_date"), F.col("customer_id"))
    return (
        customers.join(ids, "customer_id")
        .join(orders, "customer_id", "left")
        .groupBy("kept_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            *[F.min_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in PERSON_FIELDS],
            F.min("signup_date").alias("signup_date"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        )
        .withColumnRenamed("kept_id", "customer_id")
    )
