"""Every query with reference SQL gives the same rows as DuckDB on the test tables.

Run on sf0.01 and on the small copy with nulls, repeated rows and repeated
keys ("odd").
"""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, reference_sql
from vitrine.plans import jobs

# Queries whose job function has another name than the query.
JOB_NAMES = {"category_ancestry": "category_tree", "category_revenue_rollup": "category_rollup"}
# Queries whose row order is part of the result.
ORDERED = {"orders_by_status", "table_row_counts", "top_products"}

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, folder), folder, SQL[name], ordered=name in ORDERED)
