"""Tests that every query with a SQL reference returns exactly the same columns and rows on deliberately dirty data."""

from importlib import import_module
from importlib.util import find_spec
from pkgutil import iter_modules

import pytest

from riskloom import plans
from riskloom.cli import discover_queries
from tests.support import assert_matches_sql, recorded_plans

_UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def _queries_with_sql():
    for name, query in discover_queries().items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and hasattr(import_module(module), name.upper()):
            yield pytest.param(
                query, getattr(import_module(module), name.upper()), id=name
            )


def test_every_sql_definition_is_covered():
    modules = [
        import_module(f"riskloom.plans.{name}")
        for _, name, _ in iter_modules(plans.__path__)
    ]
    statement_names = {
        name.lower()
        for module in modules
        for name, value in vars(module).items()
        if isinstance(value, str) and value.lstrip().startswith(("SELECT", "WITH"))
    }
    assert statement_names == {case.id for case in _queries_with_sql()}


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, duck, query, sql):
    with recorded_plans(spark) as executed_plans:
        assert_matches_sql(query(spark, data_dir), duck, sql)
    assert executed_plans and not [
        op for op in _UNSCALABLE_OPERATORS for plan in executed_plans if op in plan
    ]
