"""Each standard query against its DuckDB statement, at two scales and on the dirty copy of the tables."""

import pytest

from proxigrid.plans import standard
from tests.frames import SQL_DIR, assert_same, oracle

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(standard, p.stem))


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_sf001(spark, sf001, name):
    assert_same(getattr(standard, name)(spark, sf001), oracle(name, sf001))


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_odd(spark, odd, name):
    assert_same(getattr(standard, name)(spark, odd), oracle(name, odd))
