"""Every model with reference SQL must return exactly what DuckDB returns over the same
tables, on the regular data and on the small table copy with nulls and repeated rows."""

import os

import pytest

import helpers
from ledgerline import jobs
from registry_sql import SQL

# The copy jobs write every table; they are exercised in test_sources.py instead.
SKIP = {"copy_tables_resumable", "reconcile_row_counts"}
NAMES = sorted(n for n in SQL if n not in SKIP)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, helpers.duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data, name):
    path, con = data
    got = helpers.rows_of_spark(getattr(jobs, name)(spark, path))
    want = helpers.rows_of_duck(con, SQL[name])
    helpers.assert_same(got, want, label=name)
