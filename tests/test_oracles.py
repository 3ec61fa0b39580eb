"""Every query with a SQL statement of its result matches DuckDB running that statement
over the same Parquet tables, on the smallest tables and on the odd copy (nulls, repeated
rows and repeated keys)."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.compare import assert_same, duck

PLAN_MODULES = ("column_jobs", "pool_jobs", "suppression_jobs", "assignment_jobs", "layout_jobs",
                "history_jobs", "check_jobs", "report_jobs", "stream_jobs", "daily", "listing_jobs")


def checked_queries():
    found = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"ringlist.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod.__name__ and sql is not None:
                found.append(pytest.param(fn, sql, id=name))
    return found


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("query,sql", checked_queries())
def test_matches_sql_small(spark, small_dir, small_duck, query, sql):
    assert_same(query(spark, small_dir), small_duck, sql, query.__name__)


@pytest.mark.parametrize("query,sql", checked_queries())
def test_matches_sql_odd(spark, odd_dir, odd_duck, query, sql):
    assert_same(query(spark, odd_dir), odd_duck, sql, query.__name__)


def test_every_query_module_has_checks():
    assert len(checked_queries()) >= 70
