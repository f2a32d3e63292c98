"""Each query with reference SQL gives the same multiset of rows as DuckDB on sf0.01."""

import os

import pytest

from paperlake.plans import queries
from paperlake.reference_sql import ALL
from tests.compare import diff, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_reference_sql(spark, data_dir, name):
    sf = os.path.join(data_dir, "sf0.01")
    got = spark_rows(getattr(queries, name)(spark, sf))
    want = duck_rows(duck(sf), ALL[name])
    assert sum(got.values()) == sum(want.values()), diff(got, want)
    assert got == want, diff(got, want)
