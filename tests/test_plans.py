"""Physical plans: no cross products, no row-at-a-time Python, pushed-down scans."""

import os

import pytest


def test_committed_version_is_pushed_down(spark, data_root):
    from tracelens.sources.model_store import FlatModelSource
    model = FlatModelSource(os.path.join(data_root, "sf0.001")).load(spark).model
    plan = model.ngrams._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(version), EqualTo(version," in plan
