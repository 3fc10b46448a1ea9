"""Streaming jobs over the tire reading feed.

Every job reads the feed with ``read_feed`` and handles it batch by batch.
Repeated deliveries are told from new readings by the readings stored for the
same dates of arrival, so files may land in any order and no query keeps
state.  A job that sums readings up writes one small table of sums per batch,
and its result adds these up.  Progress lives in the query's checkpoint
folder, so a stopped job restarted on the same folders resumes without losing
or repeating readings.

Each ``run_*`` function runs its query until the data available now is
processed (``availableNow``), the way a scheduled incremental job runs, and
returns the job's output table.  A long-running deployment starts the same
query with a processing-time trigger instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import exprs
from starmart.plans.telemetry import LATE_AFTER_HOURS, TIRE, is_late, mounted
from starmart.sources import schemas
from starmart.streaming.batches import BatchTable, unseen
from starmart.streaming.feed import read_feed

READING_COLUMNS = (
    "telemetry_id",
    "customer_id",
    "product_id",
    "reading_ts",
    "miles",
    "avg_speed_mph",
    "ambient_temp_f",
    "road_condition",
    "tread_depth_32nds",
    "tire_pressure_psi",
    "location",
    "ingest_ts",
)


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output."""

    root: str

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str = "output") -> str:
        return f"{self.root}/{name}"


def _for_each_batch(feed: DataFrame, paths: StreamPaths, take: Callable[[DataFrame, int], object]) -> None:
    writer = feed.writeStream.foreachBatch(lambda rows, batch: (take(rows, batch), None)[1])
    writer.option("checkpointLocation", paths.checkpoint("batches")).trigger(availableNow=True).start().awaitTermination()


def _stored_readings(spark: SparkSession, path: str, columns: Sequence[str]) -> BatchTable:
    fields = [schemas.TIRE_TELEMETRY[c] for c in dict.fromkeys([*columns, "ingest_ts"])] + [T.StructField("ingest_month", T.DateType())]
    return BatchTable(spark, path, T.StructType(fields), partition="ingest_month")


def run_ingest(spark: SparkSession, feed_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the feed into a readings table, one row per reading; returns the table."""
    readings = _stored_readings(spark, paths.output("readings"), READING_COLUMNS)
    feed = read_feed(spark, feed_path, max_files_per_trigger)
    _for_each_batch(feed, paths, lambda rows, batch: readings.write(unseen(rows, batch, readings), batch))
    return readings.read().select(*READING_COLUMNS)


ALERT_COLUMNS = ("telemetry_id", "customer_id", "product_id", "location", "reading_ts", "tire_pressure_psi")


def run_low_pressure_alerts(
    spark: SparkSession,
    feed_path: str,
    paths: StreamPaths,
    threshold: Decimal = Decimal("28.00"),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append one alert per distinct reading with pressure below ``threshold``; returns the alerts table."""
    alerts = _stored_readings(spark, paths.output("alerts"), ALERT_COLUMNS)
    low = read_feed(spark, feed_path, max_files_per_trigger).where(F.col("tire_pressure_psi") < F.lit(threshold))
    _for_each_batch(low, paths, lambda rows, batch: alerts.write(unseen(rows, batch, alerts), batch))
    return alerts.read().select(*ALERT_COLUMNS)


def _summed(
    spark: SparkSession, feed: DataFrame, paths: StreamPaths, columns: Sequence[str], keys: dict[str, Column], sums: dict[str, Column], merge: dict[str, Column]
) -> DataFrame:
    """New readings summed up by ``keys`` within each batch, and over all batches by ``merge``."""
    seen = _stored_readings(spark, paths.output("seen"), ["telemetry_id", *columns])
    summed = lambda rows: rows.groupBy(*[c.alias(name) for name, c in keys.items()]).agg(*[c.alias(name) for name, c in sums.items()])
    parts = BatchTable(spark, paths.output("parts"), summed(spark.createDataFrame([], seen.schema)).schema)
    _for_each_batch(feed, paths, lambda rows, batch: parts.write(summed(seen.write(unseen(rows, batch, seen), batch)), batch))
    return parts.read().groupBy(*keys).agg(*[c.alias(name) for name, c in merge.items()])


_HOURLY = (
    T.StructType()
    .add("product_id", T.StringType())
    .add("window_start", T.TimestampNTZType())
    .add("window_end", T.TimestampNTZType())
    .add("readings", T.LongType())
    .add("avg_pressure", T.DoubleType())
    .add("avg_tread", T.DoubleType())
    .add("min_tread", schemas.TIRE_TELEMETRY["tread_depth_32nds"].dataType)
)
HOURLY_COLUMNS = tuple(_HOURLY.fieldNames())


def run_hourly_product(
    spark: SparkSession,
    feed_path: str,
    paths: StreamPaths,
    late_after_hours: int = LATE_AFTER_HOURS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly per-product sensor aggregates over event time; late readings go to a side table.

    A reading is late when it arrived more than ``late_after_hours`` after it
    was taken.  That depends on the reading alone, not on what was processed
    before it: an on-time reading whose file lands after newer ones corrects its
    hour.  Late readings are stored by a second query on the same feed and read with ``late_readings``.

    Returned are all hours as they stand.  For consumers that take an hour only once, ``closed_hours``
    has those that can no longer change: an hour closes when a reading has arrived more than
    ``late_after_hours`` after its end, as whatever arrives later is late.  That holds while files land in the
    order of arrival; what lands after its hour closed is in the returned table only.
    """
    late = is_late(late_after_hours)
    aside = _stored_readings(spark, paths.output("late_readings"), READING_COLUMNS)
    late_feed = read_feed(spark, feed_path, max_files_per_trigger).where(late)
    _for_each_batch(late_feed, StreamPaths(f"{paths.root}/late"), lambda rows, batch: aside.write(unseen(rows, batch, aside), batch))

    hours = _summed(
        spark,
        read_feed(spark, feed_path, max_files_per_trigger).where(~late),
        paths,
        ["product_id", "reading_ts", "tire_pressure_psi", "tread_depth_32nds"],
        keys={"product_id": F.col("product_id"), "window_start": exprs.hour_start_ntz("reading_ts")},
        sums={
            "readings": F.count(F.lit(1)),
            "pressure": F.sum("tire_pressure_psi"),
            "pressures": F.count("tire_pressure_psi"),
            "tread": F.sum("tread_depth_32nds"),
            "treads": F.count("tread_depth_32nds"),
            "min_tread": F.min("tread_depth_32nds"),
        },
        merge={
            "readings": F.sum("readings"),
            "avg_pressure": _mean("pressure", "pressures"),
            "avg_tread": _mean("tread", "treads"),
            "min_tread": F.min("min_tread"),
        },
    )
    hours = hours.withColumn("window_end", F.timestamp_add("HOUR", F.lit(1), F.col("window_start"))).select(*HOURLY_COLUMNS)
    clock = _stored_readings(spark, paths.output("seen"), ["ingest_ts"]).read().agg(F.max("ingest_ts")).first()[0]
    if clock is not None:
        closed = F.timestamp_add("HOUR", F.lit(late_after_hours), F.col("window_end")) < exprs.ntz_literal(clock)
        published = BatchTable(spark, paths.output("closed_hours"), _HOURLY)
        before = published.read().select(F.col("product_id").alias("_product_id"), F.col("window_start").alias("_start"))
        known = F.col("product_id").eqNullSafe(F.col("_product_id")) & (F.col("window_start") == F.col("_start"))
        published.write(hours.where(closed).join(before, known, "left_anti"), time.time_ns())
    return hours


def closed_hours(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The hours that ``run_hourly_product`` has published, each once."""
    return BatchTable(spark, paths.output("closed_hours"), _HOURLY).read()


def late_readings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The readings that ``run_hourly_product`` set aside."""
    return _stored_readings(spark, paths.output("late_readings"), READING_COLUMNS).read().select(*READING_COLUMNS)


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(count))


def run_latest_tire_state(
    spark: SparkSession, feed_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the latest reading of every mounted tire, whatever order the readings arrive in.

    The latest reading has the greatest reading time, then the greatest reading id.
    """
    values = ("reading_ts", "telemetry_id", "tread_depth_32nds", "tire_pressure_psi")
    state = _summed(
        spark,
        mounted(read_feed(spark, feed_path, max_files_per_trigger)),
        paths,
        [*TIRE, *(c for c in values if c != "telemetry_id")],
        keys={c: F.col(c) for c in TIRE},
        sums={"last": F.max(F.struct(*values)), "readings": F.count(F.lit(1))},
        merge={"last": F.max("last"), "readings": F.sum("readings")},
    )
    return state.select(*TIRE, F.col("last.reading_ts").alias("last_reading_ts"), *[F.col(f"last.{c}").alias(c) for c in values[1:]], "readings")


def run_daily_usage(
    spark: SparkSession, feed_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily usage per customer (readings, miles, mean speed), corrected as late readings arrive.

    Each batch is summed up map-side first, so the large fleet account's many
    readings per day do not gather in one task.
    """
    return _summed(
        spark,
        read_feed(spark, feed_path, max_files_per_trigger).where(F.col("customer_id").isNotNull()),
        paths,
        ["customer_id", "reading_ts", "miles", "avg_speed_mph"],
        keys={"customer_id": F.col("customer_id"), "reading_date": F.col("reading_ts").cast("date")},
        sums={"readings": F.count(F.lit(1)), "miles": F.sum(F.col("miles").cast("long")), "speed": F.sum("avg_speed_mph"), "speeds": F.count("avg_speed_mph")},
        merge={"readings": F.sum("readings"), "miles": F.sum("miles"), "avg_speed_mph": _mean("speed", "speeds")},
    )
