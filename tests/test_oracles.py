"""Every query with a DuckDB statement of its result is compared with it, on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.  Pairs are
found by name: a query ``name`` in a plan module and a constant ``NAME``
in the module's ``*_sql`` sibling.
"""

import importlib

import pytest

from tests.compare import diff

MODULES = ["text_index", "grades", "feed", "documents", "search", "steps"]


def _pairs():
    pairs = []
    for module in MODULES:
        plan = importlib.import_module(f"summa.plans.{module}")
        sql = importlib.import_module(f"summa.plans.{module}_sql")
        for name in dir(sql):
            if name.isupper() and not name.startswith("_") and hasattr(plan, name.lower()):
                pairs.append(pytest.param(module, name.lower(), id=f"{module}.{name.lower()}"))
    extra = importlib.import_module("summa.plans.search_sql")
    pairs.append(pytest.param("text_index", "inverted_index_folded", id="text_index.inverted_index_folded"))
    assert extra.INVERTED_INDEX_FOLDED
    return pairs


def _sql(module: str, name: str) -> str:
    for candidate in (f"summa.plans.{module}_sql", "summa.plans.search_sql"):
        mod = importlib.import_module(candidate)
        if hasattr(mod, name.upper()):
            return getattr(mod, name.upper())
    raise KeyError(name)


@pytest.mark.parametrize("module, name", _pairs())
def test_query_matches_statement(spark, odd_tables, module, name):
    query = getattr(importlib.import_module(f"summa.plans.{module}"), name)
    problem = diff(query(spark, odd_tables), _sql(module, name), odd_tables)
    assert problem is None, problem


def test_every_plan_query_has_been_paired():
    names = {p.values[1] for p in _pairs()}
    assert {"inverted_index", "grade_report_quarantined", "current_marks", "document_index", "search_all_terms"} <= names
