"""Every job with reference SQL returns the same rows as DuckDB running that SQL on the same files."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.streaming import jobs as stream_jobs
from tests.oracle import compare, duckdb_rows, sql_files

QUERIES = sorted(sql_files())


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, dataset, name):
    base = f"{data_root}/{dataset}"
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, base)
    rows = df.collect()
    ref_names, ref_rows = duckdb_rows(base, sql_files()[name].read_text())
    problems = compare(df.columns, rows, ref_names, ref_rows)
    assert not problems, "\n".join(problems)
