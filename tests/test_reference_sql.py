"""Every query that has reference SQL gives the same rows as DuckDB on that SQL."""

import pytest

from wattline import entrypoints
from wattline.reference_sql import reference_sql

from .frames import assert_same, duck

CASES = sorted(reference_sql())


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, con, name):
    df = getattr(entrypoints, name)(spark, sf001)
    assert_same(df, con, reference_sql()[name])
