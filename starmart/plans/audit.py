"""Data audits: row counts, key integrity, dangling references and header/line coverage.

Keys and references are declared but never enforced, so these checks are how
a data team learns where the extracts break them.  Each check is one
aggregate or anti-join per table; the union of the per-table results is a
handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedupe import distinct_headers
from starmart.operators.short import broadcast_if_short
from starmart.sources import schemas


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_audit(tables: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """NULL keys, repeated key values and the rows beyond the first for them, per table.

    Keys compare as exact strings.  ``duplicate_rows`` is rows minus distinct
    non-NULL keys minus NULL keys.
    """
    keys = keys or schemas.KEYS
    parts = []
    for name, key in keys.items():
        per_key = tables[name].groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
                F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
                F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_n") - 1)), F.lit(0))
                .cast("long")
                .alias("duplicate_rows"),
            ).select(F.lit(name).alias("table_name"), "null_keys", "duplicate_keys", "duplicate_rows")
        )
    return _union(parts)


def orphan_values(tables: dict[str, DataFrame], relationship: schemas.Relationship) -> DataFrame:
    """Non-NULL reference values with no parent key, and how many child rows hold each.

    Child rows are first counted per reference value (combined map-side), so
    the anti-join sees each value once: a customer with a third of all rows
    is one row here.
    """
    per_value = (
        tables[relationship.child]
        .where(F.col(relationship.column).isNotNull())
        .groupBy(F.col(relationship.column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parent_keys = tables[relationship.parent].select(F.col(relationship.parent_key).alias("_parent_key"))
    return per_value.join(parent_keys, F.col("_value") == F.col("_parent_key"), "left_anti")


def orphan_audit(
    tables: dict[str, DataFrame],
    relationships: tuple[schemas.Relationship, ...] = schemas.RELATIONSHIPS,
) -> DataFrame:
    """Count of dangling references per documented relationship, child rows counted as stored.

    Each table is read once as a child and once as a parent.  References and keys are listed
    below each other and grouped by value; a value without a key is dangling.
    """

    def listed(name: str, columns: list[tuple[int, str]]) -> DataFrame:
        values = [F.struct(F.lit(k).alias("_number"), F.col(c).cast("string").alias("_value")) for k, c in columns]
        return tables[name].select(F.inline(F.array(*values))).where(F.col("_value").isNotNull())

    children: dict[str, list[tuple[int, str]]] = {}
    parents: dict[str, list[tuple[int, str]]] = {}
    for number, r in enumerate(relationships):
        children.setdefault(r.child, []).append((number, r.column))
        parents.setdefault(r.parent, []).append((number, r.parent_key))
    used = _union([listed(name, c).withColumn("_rows", F.lit(1)) for name, c in children.items()])
    keys = _union([listed(name, c).withColumn("_rows", F.lit(0)) for name, c in parents.items()])
    values = used.unionByName(keys).groupBy("_number", "_value").agg(F.sum("_rows").alias("_rows"), F.min("_rows").alias("_least"))
    missing = values.where("_least > 0").groupBy("_number").agg(F.sum("_rows").alias("orphans"))
    names = F.array(*[F.lit(r.name) for r in relationships])
    every = used.sparkSession.range(len(relationships)).select(F.col("id").cast("int").alias("_number"), F.get(names, F.col("id").cast("int")).alias("relationship"))
    return every.join(missing, "_number", "left").select("relationship", F.coalesce("orphans", F.lit(0)).alias("orphans"))


def quarantine_orphans(
    tables: dict[str, DataFrame],
    relationships: tuple[schemas.Relationship, ...] = schemas.RELATIONSHIPS,
) -> DataFrame:
    """Every (table, row id, column) whose non-NULL reference names a missing parent, with the value.

    ``row_id`` is the referring row's first column; identical repeated rows
    are reported once.  The dangling values are found first; the child rows
    holding them are then picked out with a semi-join against that (usually
    tiny) set.
    """
    parts = []
    for r in relationships:
        key = schemas.KEYS[r.child]
        missing = broadcast_if_short(orphan_values(tables, r).select("_value"))
        rows = tables[r.child].join(missing, F.col(r.column) == F.col("_value"), "left_semi")
        parts.append(
            rows.select(
                F.lit(r.child).alias("table_name"),
                F.col(key).cast("string").alias("row_id"),
                F.lit(r.column).alias("column_name"),
                F.col(r.column).cast("string").alias("missing_value"),
            )
        )
    return _union(parts).distinct()


def order_line_coverage(sales_orders: DataFrame, sales_order_items: DataFrame) -> DataFrame:
    """Per header status: headers, headers without lines, and lines carried by headers of that status."""
    per_order = sales_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    headers = distinct_headers(sales_orders).select("order_id", "status")
    return (
        headers.join(per_order, "order_id", "left")
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("headers"),
            F.count_if(F.col("_lines").isNull()).alias("headers_without_lines"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        )
    )
