"""Each named query against DuckDB SQL that states its result, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from corpuslens.plans import jobs, queries
from corpuslens.plans.oracles import ORACLE_SQL

from helpers import assert_same_rows, duckdb_rows

# Slopes are about 1e-3 per day, so fits are compared to more digits.
DIGITS = {"trend_fit": 9, "trend_fits_all_domains": 9}


def runner(name):
    return getattr(queries, name, None) or getattr(jobs, f"run_{name}")


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, name, data):
    base = os.path.join(data_root, data)
    if not os.path.isdir(base):
        pytest.skip(f"{data} tables are absent")
    df = runner(name)(spark, base)
    cols, expected = duckdb_rows(base, ORACLE_SQL[name])
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, DIGITS.get(name, 6))
