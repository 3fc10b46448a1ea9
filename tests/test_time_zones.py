"""Time-based results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from starmart.streaming import telemetry as streams
from starmart.streaming.telemetry import HOURLY_COLUMNS, StreamPaths
from tests.oracle import compare, duckdb_rows, sql_files


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_stream_windows_ignore_session_zone(spark, data_root, far_zone, scratch):
    base = f"{data_root}/sf0.001"
    df = streams.run_hourly_product(spark, f"{base}/tire_telemetry.parquet", StreamPaths(f"{scratch}/job")).select(
        *HOURLY_COLUMNS
    )
    ref_names, ref_rows = duckdb_rows(base, sql_files()["telemetry_hourly_product_stream"].read_text())
    problems = compare(df.columns, df.collect(), ref_names, ref_rows)
    assert not problems, "\n".join(problems)
