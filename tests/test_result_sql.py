"""Every job that has a SQL statement of its result matches DuckDB, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from fathom.operators.changes import AmbiguousMatchError
from fathom.plans import result_sql, result_sql_names
from fathom.plans.catalog import jobs
from tests.oracle import assert_same, duck

#: Jobs that must abort on the odd tables by their own rules, and the error they raise there.
ABORTS_ON_ODD = {"upsert_cluster_state": AmbiguousMatchError}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", result_sql_names())
def test_matches_sql(spark, sf001, con, name):
    df = jobs()[name](spark, sf001)
    assert_same(df, con, result_sql(name))


@pytest.mark.parametrize("name", result_sql_names())
def test_matches_sql_on_odd_rows(spark, odd, odd_con, name):
    if name in ABORTS_ON_ODD:
        with pytest.raises(ABORTS_ON_ODD[name]):
            jobs()[name](spark, odd)
        return
    assert_same(jobs()[name](spark, odd), odd_con, result_sql(name))
