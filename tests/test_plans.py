"""Tests that each plan with reference SQL matches the result of running that SQL in DuckDB."""

import importlib

import pytest

from stridelake.plans.index import PLANS
from tests.comparing import assert_results_equal, run_sql


def _plans_with_sql() -> list:
    """Pair each plan with the SQL constant of the same name in its sibling `*_sql` module."""
    return [
        pytest.param(plan, sql, id=name)
        for name, plan in PLANS.items()
        if (
            sql := getattr(
                importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
            )
        )
    ]


pytestmark = pytest.mark.parametrize(("plan", "sql"), _plans_with_sql())


def test_matches_sql_on_sample_tables(spark, sample_folder, plan, sql):
    assert_results_equal(plan(spark, sample_folder), run_sql(sql, sample_folder))


def test_matches_sql_on_edge_case_tables_with_hot_key_splitting(
    strained, awkward_folder, plan, sql
):
    assert_results_equal(plan(strained, awkward_folder), run_sql(sql, awkward_folder))


def test_matches_sql_on_empty_tables(spark, empty_folder, plan, sql):
    assert_results_equal(plan(spark, empty_folder), run_sql(sql, empty_folder))
