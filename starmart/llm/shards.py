"""Contiguous shards of nearly equal byte size.

The rows' sizes are summed up over the whole order from per-partition totals,
and the sum is cut at equal targets, so a shard misses its target by at most
one row's size, however sizes and sources are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ordered import running_totals


def balanced_shards(rows: DataFrame, order: list[Column], shards: int, size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard counted from 0.

    Shards follow ``order``, which should end in unique columns.  ``size`` names
    the column of row sizes in bytes; NULL counts as 0.  A row belongs to the
    shard that holds its middle byte.  Only the columns of ``rows`` and the two
    new ones return; a column already named ``shard`` or ``slot`` is replaced.
    An empty table stays empty.
    """
    rows = rows.drop("shard", "slot").withColumn("_one", F.lit(1))
    placed = running_totals(rows, order, {"_bytes_before": size, "_rows_before": "_one"})
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    middle = F.col("_bytes_before") + F.coalesce(F.col(size), F.lit(0)) / 2
    shard = F.floor(middle * shards / F.lit(max(total, 1)))
    cut = placed.withColumn("shard", F.least(shard, F.lit(shards - 1)).cast("int"))
    first = cut.groupBy("shard").agg(F.min("_rows_before").alias("_first"))
    joined = cut.join(F.broadcast(first), "shard")
    return joined.withColumn("slot", F.col("_rows_before") - F.col("_first")).drop(
        "_one", "_bytes_before", "_rows_before", "_first"
    )
