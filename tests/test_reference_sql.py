"""Each query with reference SQL returns what DuckDB computes independently."""

from __future__ import annotations

import pytest

from coldstock import jobs
from coldstock.sql import reference_sql
from reference import assert_same

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, tiny, name):
    assert_same(getattr(jobs, name)(spark, tiny), tiny, reference_sql()[name])
