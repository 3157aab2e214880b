"""Check every named query that has a SQL equivalent against DuckDB, on both sample and edge-case tables."""

import importlib

import pytest

from tests.helpers import assert_matches_sql

AREAS = ("ingest", "counts", "trends", "feed", "streams", "history", "corpus")


def iter_queries_with_sql():
    for area in AREAS:
        query_module = importlib.import_module(f"moodwire.plans.{area}")
        sql_module = importlib.import_module(f"moodwire.plans.{area}_sql")
        for name, sql in vars(sql_module).items():
            if name.isupper() and hasattr(query_module, name.lower()):
                yield pytest.param(
                    getattr(query_module, name.lower()), sql, id=name.lower()
                )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
