"""Each relational query agrees row for row with its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir, duck
from tillroll.plans import cleaning, flow, marts
from tillroll.plans.sql import REFERENCE_SQL

PLANS = {
    name: getattr(module, name)
    for module in (cleaning, marts, flow)
    for name in REFERENCE_SQL
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    path, con = tables
    assert_same_rows(PLANS[name](spark, path), con, REFERENCE_SQL[name])
