"""Each job with a reference SQL statement returns exactly its rows."""

from __future__ import annotations

import os

import pytest

from itemtrail.plans import queries
from itemtrail.plans.reference_sql import REFERENCE_SQL
from tests.helpers import duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(getattr(queries, name)(spark, data_dir))
    want = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert sum(got.values()) == sum(want.values())
    assert got == want
