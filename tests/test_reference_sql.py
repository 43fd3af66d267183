"""Every named query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from martforge.plans import jobs, queries
from martforge.plans.reference_sql import reference_sql
from tests.conftest import data_dir, duckdb_over, same_rows

SQL = reference_sql()


def named(name):
    return getattr(jobs, name, None) or getattr(queries, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    folder = data_dir(request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, scale, name):
    folder, con = scale
    expected = con.execute(SQL[name]).fetchall()
    got_df = named(name)(spark, folder)
    assert same_rows(got_df.collect(), expected)
    assert len(got_df.columns) == len(con.execute(SQL[name]).description)


def test_run_summary_order(spark):
    rows = named("run_summary")(spark, data_dir("sf0.001")).collect()
    finished = [r["run_finished_at"] for r in rows]
    nulls = [f for f in finished if f is None]
    assert finished[: len(nulls)] == nulls
    rest = finished[len(nulls):]
    assert rest == sorted(rest, reverse=True)
