"""Every batch job against its DuckDB statement, on the regular and the odd tables."""

import pytest

from arenastat.plans import jobs, oracle
from compare import assert_same, duck

NAMES = oracle.names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001)
    assert_same(got, duck(sf001, oracle.load(name)))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    assert_same(got, duck(odd, oracle.load(name)))
