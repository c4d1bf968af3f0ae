"""Many K-means fits share their passes over the points."""

from __future__ import annotations

import numpy as np
import pytest

from glucoscope.operators import clustering


def test_fits_run_side_by_side_and_equal_single_fits(spark, monkeypatch):
    x = np.random.default_rng(11).normal(0, 1, size=(400, 2))
    points = spark.createDataFrame([(float(a), float(b)) for a, b in x], "x double, y double").cache()
    starts = [x[:k] for k in (1, 2, 5, 8)]
    passes, sums = [], clustering._cluster_sums
    monkeypatch.setattr(clustering, "_cluster_sums", lambda *args: passes.append(1) or sums(*args))
    fits = clustering.lloyd(points, ["x", "y"], starts)
    assert len(passes) <= max(fit.rounds for fit in fits) + 2
    for start, fit in zip(starts, fits):
        centres = start
        for _ in range(fit.rounds):
            near = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
            centres = np.array([x[near == j].mean(0) for j in range(len(start))])
        assert np.allclose(fit.final, centres) and fit.sizes == np.bincount(near, minlength=len(start)).tolist()
        assert (((x[:, None] - centres) ** 2).sum(-1).argmin(1) == near).all()
        assert fit.sse == pytest.approx(((x - centres[near]) ** 2).sum())
