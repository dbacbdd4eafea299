"""Compare each query with its reference SQL, where one exists, on sample, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tallylake.queries.index import QUERIES
from tests.support import assert_matches_sql, settings

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_edge_cases_with_large_plans_in_non_utc_time_zone(
    spark, odd_dir, large_plans, query, sql
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
