"""Exploration and error analysis: tags, coverage, bias tables, principal-component maps."""

from __future__ import annotations

import numpy as np
import pytest

from playlens.operators import bias, explore, hits
from playlens.plans import exploration
from tests.conftest import assert_same_rows, duck_for


def test_tag_tables_match_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(exploration.top_tags(spark, mid_dir, 15), con, explore.TOP_TAGS_SQL.replace("{n}", "15"))
    assert_same_rows(exploration.tag_coverage(spark, mid_dir), con, explore.TAG_COVERAGE_SQL)


def test_pca_map_laws(spark, small_dir):
    coords = exploration.items_pca_map_all(spark, small_dir).toPandas()
    x, y = coords["x"].to_numpy(), coords["y"].to_numpy()
    assert abs(x.mean()) < 1e-6 and abs(y.mean()) < 1e-6
    assert x.var() >= y.var() - 1e-12
    assert abs(np.mean(x * y)) < 1e-6 * max(1.0, x.var())


def test_principal_axes_sign_rule(spark):
    rows = spark.createDataFrame([([float(i), -2.0 * i, 0.1 * (i % 3)],) for i in range(30)], "features array<float>")
    axes = explore.principal_axes(rows)
    for axis in (axes.x_axis, axes.y_axis):
        assert axis[int(np.argmax(np.abs(axis)))] > 0
        assert np.linalg.norm(axis) == pytest.approx(1.0)
    assert abs(np.dot(axes.x_axis, axes.y_axis)) < 1e-9
