"""Declared schemas, versioned table storage and SQL publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.dedupe import distinct_readings
from starmart.plans import analysis_tables, star, views
from starmart.sources import schemas
from starmart.sources.store import replace_table
from starmart.sources.tables import Tables, conform
from tests.oracle import compare


def test_conform_fills_only_absent_columns(spark):
    raw = spark.createDataFrame([("S1", None), ("S2", "CA")], "store_id string, country string")
    got = conform(raw, schemas.STORES, schemas.DEFAULTS["stores"]).collect()
    assert [(r["store_id"], r["country"]) for r in got] == [("S1", None), ("S2", "CA")]
    raw = spark.createDataFrame([("C1",)], "customer_id string")
    row = conform(raw, schemas.CUSTOMERS, schemas.DEFAULTS["customers"]).first()
    assert row["home_country"] == "US" and row["email"] is None


def test_extracts_read_under_declared_schema(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    for name, schema in schemas.EXTRACTS.items():
        assert [(f.name, f.dataType) for f in t[name].schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_a_stored_table_changes_only_when_its_new_rows_are_complete(spark):
    name = "store_test.numbers"
    assert replace_table(spark, name, spark.range(3)).count() == 3
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(spark, name, broken)
    assert spark.table(name).count() == 3
    old = spark.table(name)
    assert sorted(r["id"] for r in replace_table(spark, name, old.selectExpr("id + 10 AS id")).collect()) == [10, 11, 12]
    assert sorted(r["id"] for r in old.collect()) == [0, 1, 2]  # a reader that began earlier can finish
    assert replace_table(spark, name, spark.range(2).selectExpr("id", "'x' AS label")).columns == ["id", "label"]


def test_published_views_answer_sql(spark, data_root):
    base = f"{data_root}/sf0.001"
    counts = {r["view_name"]: r["rows"] for r in views.publish_star_views(spark, base).collect()}
    assert counts["dim_date"] == 1097 and len(counts) == 11
    same = {
        "fact_sales": jobs.fact_sales,
        "fact_telemetry": jobs.fact_telemetry,
        "v_monthly_sales_by_category": jobs.monthly_sales_by_category,
        "v_claim_rate_by_model": jobs.claim_rate_by_model,
        "v_tread_wear_trend": jobs.tread_wear_trend,
    }
    for name, job in same.items():
        view, df = spark.table(name), job(spark, base)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in df.schema], name
        assert not compare(view.columns, view.collect(), df.columns, df.collect()), name


def test_published_views_show_rows_that_land_later(spark, data_root, scratch):
    for name in schemas.EXTRACTS:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    views.publish_star_views(spark, scratch)
    counted = lambda: spark.table("v_claim_rate_by_model").selectExpr("sum(claim_count)").first()[0]
    before, claims = spark.table("fact_warranty_claim").count(), counted()
    spark.read.parquet(f"{data_root}/sf0.001/warranty_claims.parquet").limit(7).write.mode("append").parquet(f"{scratch}/warranty_claims.parquet")
    assert spark.table("fact_warranty_claim").count() == before + 7
    assert counted() > claims


@pytest.fixture(scope="module")
def analysis(spark, data_root):
    """The odd data set laid out for analyses."""
    counts = {r["table_name"]: r["rows"] for r in jobs.load_analysis_tables(spark, f"{data_root}/odd").collect()}
    raw = Tables(spark, f"{data_root}/odd")
    assert counts["tire_telemetry"] == raw.tire_telemetry.select("telemetry_id").distinct().count() < raw.tire_telemetry.count()
    return "analysis"


@pytest.mark.parametrize("job", ["fact_sales", "fact_telemetry", "claim_rate_by_model", "abnormal_wear", "metrics_by_region_state", "tire_life_report"])
def test_jobs_give_the_same_on_analysis_tables(spark, data_root, analysis, job):
    a, b = getattr(jobs, job)(spark, analysis), getattr(jobs, job)(spark, f"{data_root}/odd")
    assert not compare(a.columns, a.collect(), b.columns, b.collect())


def test_analysis_tables_need_no_shuffle_of_facts(spark, analysis):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    t = Tables(spark, analysis)
    joined = plan(star.sales_lines(t.sales_order_items.hint("merge"), t.sales_orders))
    assert "SortMergeJoin" in joined and "Exchange" not in joined
    assert "Exchange" not in plan(jobs.fact_telemetry(spark, analysis))


def test_new_readings_are_added_once(spark, data_root, analysis):
    raw = Tables(spark, f"{data_root}/odd").tire_telemetry
    middle = raw.agg(F.expr("percentile(unix_micros(CAST(ingest_ts AS TIMESTAMP)), 0.5)")).first()[0]
    early = F.expr(f"unix_micros(CAST(ingest_ts AS TIMESTAMP)) < {middle}")
    replace_table(spark, analysis_tables.READINGS, distinct_readings(raw.where(early)))
    late = raw.where(~early).unionByName(raw.where(early).limit(50))
    for _ in range(2):
        stored = analysis_tables.add_readings(spark, late)
        assert stored.count() == stored.select("telemetry_id").distinct().count() == raw.select("telemetry_id").distinct().count()


def test_command_line_runs_a_job(spark, data_root, scratch):
    from starmart.__main__ import available, main

    assert "monthly_sales_by_category" in available() and "daily_usage_stream" in available()
    out = f"{scratch}/out"
    assert main(["monthly_sales_by_category", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0
