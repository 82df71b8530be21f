"""Silver views keep every row and every pass-through value, and never expose credentials."""

from __future__ import annotations

import os

import pytest

from vitrine.operators.silver import SILVER_MODELS, conform
from vitrine.sources.tables import present_tables, read_table


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_views_keep_rows_and_values(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    for table in present_tables(spark, folder):
        model = next(m for m in SILVER_MODELS.values() if m.source == table)
        source = read_table(spark, folder, table)
        view = conform(source, model)
        kept = [c for c in model.columns if c in source.columns]
        assert view.count() == source.count(), table
        assert view.select(*kept).exceptAll(source.select(*kept)).isEmpty(), table
        assert source.select(*kept).exceptAll(view.select(*kept)).isEmpty(), table
        assert "password_hash" not in view.columns
        assert view.columns == list(model.columns) + [f"{t}_utc" for t in model.timestamps]
