"""Every query that has a SQL statement must return exactly that statement's rows."""

import pytest

from reviewlens.cli import discover_queries
from reviewlens.plans import sql
from tests.support import assert_equals_sql, get_physical_plan

pytestmark = pytest.mark.parametrize("name", sql.list_statement_names())

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    result_df = discover_queries()[name](spark, sample_dir)
    assert_equals_sql(result_df, sample_dir, sql.load_statement(name))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]


def test_matches_sql_on_edge_case_tables_with_hot_keys(
    spark, awkward_dir, hot_keys, name
):
    assert_equals_sql(
        discover_queries()[name](spark, awkward_dir),
        awkward_dir,
        sql.load_statement(name),
    )


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_equals_sql(
        discover_queries()[name](spark, empty_dir), empty_dir, sql.load_statement(name)
    )
