"""Tables that a streaming query writes batch by batch, and new readings told from repeated deliveries.

A batch is written to a folder of its own, ``batch=<number>/attempt=<time>``.
Spark may replay a batch after a failure.  The replay writes another attempt, and readers take the last attempt
of each batch, so nothing counts twice and nothing is deleted.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchTable:
    """The rows written so far, in the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str | None = None):
        self.spark, self.path, self.schema, self.partition = spark, path, schema, partition

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store one batch's rows and return them as stored."""
        folder = f"{self.path}/batch={batch}/attempt={time.time_ns()}"
        writer = rows.select(*self.schema.fieldNames()).write
        (writer.partitionBy(self.partition) if self.partition else writer).parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self, where: Column | None = None) -> DataFrame:
        """The rows of all batches, or those that ``where`` selects, which may name ``batch``."""
        kept = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.LongType())])
        try:
            rows = self.spark.read.schema(kept).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        if where is not None:
            rows = rows.where(where)
        # attempts at one batch hold the same rows, so the filter leaves the last one comparable
        last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return rows.join(F.broadcast(last), ["batch", "attempt"]).select(*self.schema.fieldNames())


def unseen(deliveries: DataFrame, batch: int, seen: BatchTable) -> DataFrame:
    """The readings among ``deliveries`` that no earlier batch delivered, each once.

    Copies of a reading share its time of arrival, so only stored readings from the span of
    time in which these arrived are looked at, whenever the copies land.  ``seen`` is partitioned by
    ``ingest_month`` and holds the earlier batches' readings.  No streaming state is kept.
    """
    rows = deliveries.withColumn("ingest_month", F.trunc("ingest_ts", "month")).dropDuplicates(["telemetry_id"])
    span = deliveries.agg(F.collect_set(F.trunc("ingest_ts", "month")).alias("months"), F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")).first()
    near = F.col("ingest_month").isin(span["months"]) & F.col("ingest_ts").between(F.lit(span["first"]).cast("timestamp_ntz"), F.lit(span["last"]).cast("timestamp_ntz"))
    earlier = seen.read((F.col("batch") < batch) & near).select("telemetry_id")
    return rows.join(earlier, "telemetry_id", "left_anti").hint("rebalance", "ingest_month")
