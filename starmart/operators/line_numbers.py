"""Gap-free global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort key (Spark samples the key
to pick balanced bounds, so even one huge order is split across ranges),
sorted within each range, numbered locally, and shifted by the number of rows
in all earlier ranges.  The per-range counts form a table with one row per
partition, which is the only thing combined globally.

Range bounds come from a random sample, so two evaluations of the same plan
can split the rows differently.  The partitioned, locally numbered rows are
therefore checkpointed once to the shared folder, and both the per-range
counts and the final numbers are read from that one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.store import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list[Column], name: str = "line_number", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..N over all rows of ``df`` in the total order ``order``, with no gaps.

    ``order`` must be a total order (end it with a unique column); the
    numbering then does not depend on how the input is split or stored.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - (F.col("_part").cast("long") * F.lit(1 << 33)))
        .checkpoint()
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )


def global_line_numbers(sales_order_items: DataFrame) -> DataFrame:
    """Number every order line 1..N by order id, then line id (code-point order); NULL order ids first."""
    order = [F.col("order_id").asc_nulls_first(), F.col("order_item_id").asc_nulls_first()]
    numbered = number_rows(sales_order_items.select("order_item_id", "order_id"), order)
    return numbered.select("order_item_id", F.col("line_number").cast("long"))
