"""Plan checks: filters and column pruning reach the scan, no Python evaluation, no pair explosion."""

from __future__ import annotations

import inspect

import pytest

from corpuslens.plans import queries

QUERY_NAMES = sorted(
    name for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == queries.__name__
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = physical_plan(getattr(queries, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_domain_filter_and_columns_reach_the_scan(spark, sf001):
    plan = physical_plan(queries.top_words(spark, sf001))
    assert "StringStartsWith(harvest_domain,hep)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "summary" not in scan and "author" not in scan


def test_lexicons_become_hash_sets(spark, sf001):
    df = queries.clean_lemmas(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan.upper()


def test_top_n_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in physical_plan(queries.top_bigrams(spark, sf001))
