"""Running totals over a global order, computed from per-partition totals.

Rows are range-partitioned and sorted on the order, summed up within their
partition, and checkpointed once, as range bounds come from a random sample.
The totals of earlier partitions, one row per partition, are then added.  No
task sees more than its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.store import ensure_checkpoint_dir


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``{name: column}``, the sum of the whole-number column over all rows before this one.

    ``order`` should end in unique columns; rows that tie in it take any order
    among themselves.  NULL counts as 0.  An empty table stays empty.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    )
    schema = T.StructType(ranged.schema.fields + [T.StructField(name, T.LongType()) for name in totals])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = dict.fromkeys(totals, 0)
        for batch in batches:
            columns = list(batch.columns)
            for name, source in totals.items():
                values = batch.column(source).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
                ends = before[name] + np.cumsum(values)
                columns.append(pa.array(ends - values))
                before[name] = int(ends[-1]) if len(ends) else before[name]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *totals])

    local = ranged.mapInArrow(sum_up, schema).checkpoint()
    sums = local.groupBy("_part").agg(*[F.sum(source).alias(f"_sum_{name}") for name, source in totals.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_part", *[F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals]
    )
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in totals])
