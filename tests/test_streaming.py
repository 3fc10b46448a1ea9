"""Streaming jobs: a feed that lands in parts, with the job stopped and restarted between parts,
ends with the same tables as one batch computation over the whole feed."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.sources import schemas
from starmart.streaming import telemetry as streams
from starmart.streaming.telemetry import HOURLY_COLUMNS, StreamPaths
from tests.oracle import compare, duckdb_rows, sql_files

PARTS = 4


def _land_feed(spark, source: str, feed_dir: str, parts: range) -> None:
    """Write slices of the reading table, in arrival order, as separate files of a landing folder.

    The slices only re-cut the test data set's own readings to play a feed that lands in parts.
    """
    df = spark.read.schema(schemas.TIRE_TELEMETRY).parquet(source)
    ranked = df.withColumn("_slice", F.ntile(PARTS).over(Window.orderBy("ingest_ts", "telemetry_id")))
    for i in parts:
        (
            ranked.where(F.col("_slice") == i + 1)
            .drop("_slice")
            .coalesce(1)
            .write.mode("errorifexists")
            .parquet(f"{feed_dir}/part-{i:02d}")
        )


RUNNERS = {
    "telemetry_stream_ingest": (streams.run_ingest, None),
    "low_pressure_alerts_stream": (streams.run_low_pressure_alerts, None),
    "telemetry_hourly_product_stream": (streams.run_hourly_product, HOURLY_COLUMNS),
    "latest_tire_state_stream": (streams.run_latest_tire_state, None),
    "daily_usage_stream": (streams.run_daily_usage, None),
}


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_restart_gives_same_final_table(spark, data_root, scratch, name, newest_first):
    source = f"{data_root}/odd/tire_telemetry.parquet"
    feed_dir = f"{scratch}/feed"
    paths = StreamPaths(f"{scratch}/job")
    run, columns = RUNNERS[name]

    first, second = (range(2, PARTS), range(0, 2)) if newest_first else (range(0, 2), range(2, PARTS))
    _land_feed(spark, source, feed_dir, first)
    run(spark, f"{feed_dir}/*", paths, max_files_per_trigger=1).count()
    _land_feed(spark, source, feed_dir, second)
    result = run(spark, f"{feed_dir}/*", paths, max_files_per_trigger=1)
    if columns:
        result = result.select(*columns)

    ref_names, ref_rows = duckdb_rows(f"{data_root}/odd", sql_files()[name].read_text())
    problems = compare(result.columns, result.collect(), ref_names, ref_rows)
    assert not problems, "\n".join(problems)


def test_each_hour_is_published_once_and_never_changes(spark, data_root, scratch):
    feed_dir, paths = f"{scratch}/feed", StreamPaths(f"{scratch}/job")
    counts = []
    for part in range(2):
        _land_feed(spark, f"{data_root}/sf0.001/tire_telemetry.parquet", feed_dir, range(2 * part, 2 * part + 2))
        hours = streams.run_hourly_product(spark, f"{feed_dir}/*", paths)
        counts.append(streams.closed_hours(spark, paths).count())
    published = streams.closed_hours(spark, paths)
    assert 0 < counts[0] < counts[1] < hours.count()
    assert published.select("product_id", "window_start").distinct().count() == counts[1]
    assert published.exceptAll(hours).isEmpty()


def test_rerun_without_new_data_changes_nothing(spark, data_root, scratch):
    source = f"{data_root}/sf0.001/tire_telemetry.parquet"
    paths = StreamPaths(f"{scratch}/job")
    first = streams.run_latest_tire_state(spark, source, paths).collect()
    second = streams.run_latest_tire_state(spark, source, paths).collect()
    assert sorted(first) == sorted(second)
    assert len(first) > 0


def test_replayed_batches_count_once(spark, scratch):
    from starmart.streaming.batches import BatchTable

    table = BatchTable(spark, f"{scratch}/table", spark.range(1).schema)
    assert table.read().count() == 0
    table.write(spark.range(5), 0)
    table.write(spark.range(5, 7), 1)
    table.write(spark.range(5, 8), 1)  # the first attempt at this batch was cut short
    assert sorted(r["id"] for r in table.read().collect()) == list(range(8))
    assert table.read(F.col("batch") < 1).count() == 5


def test_only_readings_that_arrived_in_the_same_span_are_compared(spark, scratch):
    from starmart.streaming.batches import BatchTable, unseen

    rows = lambda ids, day: spark.createDataFrame([(i,) for i in ids], "telemetry_id string").withColumn("ingest_ts", F.lit(day).cast("timestamp_ntz"))
    schema = spark.createDataFrame([], "telemetry_id string, ingest_ts timestamp_ntz, ingest_month date").schema
    seen = BatchTable(spark, f"{scratch}/seen", schema, partition="ingest_month")
    for batch, (ids, day) in enumerate([("ab", "2024-01-01 10:00:00"), ("cd", "2024-03-05 10:00:00")]):
        seen.write(unseen(rows(ids, day), batch, seen), batch)
    again = unseen(rows("abbe", "2024-01-01 10:00:00"), 2, seen)
    assert [r["telemetry_id"] for r in again.collect()] == ["e"]
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "ingest_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    # a replay of a batch does not take its own first attempt for an earlier delivery
    assert unseen(rows("cd", "2024-03-05 10:00:00"), 1, seen).count() == 2


def test_registered_job_resumes_on_the_same_feed(spark, data_root):
    from starmart.streaming import jobs

    feed = f"{data_root}/sf0.001/tire_telemetry.parquet"
    assert jobs.stream_paths(spark, "resumes", feed) == jobs.stream_paths(spark, "resumes", feed)
