"""Every job with an SQL statement returns the rows DuckDB computes from it over the same tables."""

import os

import pytest

from shopcast.plans import clv_jobs, ingest_jobs, reports
from shopcast.plans.sql_statements import sql_statements
from tests.compare import duck, rows_equal

SQL = sql_statements()
MODULES = (reports, clv_jobs, ingest_jobs,)
JOBS = {n: getattr(m, n) for m in MODULES for n in SQL if hasattr(m, n)}
NAMES = sorted(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_statement(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    got = [tuple(r) for r in JOBS[name](spark, base).collect()]
    want = duck(base).execute(SQL[name]).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg
