"""Streaming jobs over a data set folder's reading feed, as ``(spark, base_dir)`` functions.

The feed is ``{base_dir}/tire_telemetry.parquet``.  A job keeps its progress and
output in a folder under the shared folder (``spark.checkpoint.dir``) that is named after
the feed, so calling it again, after a stop or when files were added, reads only what is new.  A feed
whose first file was replaced is another feed and starts afresh.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import schemas
from starmart.sources.store import shared_dir
from starmart.streaming import telemetry as streams
from starmart.streaming.telemetry import HOURLY_COLUMNS, StreamPaths


FILES_PER_TRIGGER = 100


def stream_paths(spark: SparkSession, job: str, feed: str) -> StreamPaths:
    """The folder of one streaming job over one feed, under the shared folder."""
    files = spark.read.schema(schemas.TIRE_TELEMETRY).parquet(feed).select("_metadata.file_modification_time", "_metadata.file_path")
    first = files.agg(F.min(F.struct("file_modification_time", "file_path"))).first()[0]
    name = hashlib.sha256(repr((feed, first)).encode()).hexdigest()[:24]
    return StreamPaths(f"{shared_dir(spark)}/starmart/streams/{job}/{name}")


def _feed(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/tire_telemetry.parquet"


def telemetry_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the reading feed into a readings table, one row per reading, exactly once."""
    feed = _feed(base_dir)
    return streams.run_ingest(spark, feed, stream_paths(spark, "ingest", feed), max_files_per_trigger=FILES_PER_TRIGGER)


def telemetry_hourly_product_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly per-product sensor aggregates over reading time, late readings set aside."""
    feed = _feed(base_dir)
    return streams.run_hourly_product(spark, feed, stream_paths(spark, "hourly_product", feed), max_files_per_trigger=FILES_PER_TRIGGER).select(
        *HOURLY_COLUMNS
    )


def low_pressure_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per distinct reading with pressure below 28 psi, written once."""
    feed = _feed(base_dir)
    return streams.run_low_pressure_alerts(spark, feed, stream_paths(spark, "low_pressure_alerts", feed), max_files_per_trigger=FILES_PER_TRIGGER)


def latest_tire_state_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest reading of every mounted tire, upserted as readings stream in."""
    feed = _feed(base_dir)
    return streams.run_latest_tire_state(spark, feed, stream_paths(spark, "latest_tire_state", feed), max_files_per_trigger=FILES_PER_TRIGGER)


def daily_usage_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, miles and mean speed per customer and day, corrected as late readings arrive."""
    feed = _feed(base_dir)
    return streams.run_daily_usage(spark, feed, stream_paths(spark, "daily_usage", feed), max_files_per_trigger=FILES_PER_TRIGGER)
