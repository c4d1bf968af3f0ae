"""DBSCAN, K-means and the cluster scores against hand cases and brute force."""

from __future__ import annotations

import numpy as np
import pytest

from glucoscope.operators import clustering


def brute_dbscan(x: np.ndarray, eps: float, min_samples: int):
    """Textbook DBSCAN over all pairs: clusters numbered by their smallest core index."""
    n = len(x)
    adj = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1) <= eps * eps
    nb = adj.sum(1)
    core = nb >= min_samples
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], c
            while stack:
                j = stack.pop()
                for k in np.nonzero(adj[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    labels = comp.copy()
    for i in range(n):
        if not core[i]:
            near = comp[adj[i] & core]
            labels[i] = near.min() if len(near) else -1
    return labels, nb, core


def _points(spark, xs, ys=None):
    ys = ys if ys is not None else [0.0] * len(xs)
    return spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(xs, ys))],
                                 "id long, x double, y double")


@pytest.mark.parametrize("seed", [1, 2])
def test_dbscan_equals_brute_force_on_random_points(spark, seed):
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(c, 0.15, size=(60, 2)) for c in ([0, 0], [1.5, 1.0], [-1, 2])]
    x = np.vstack(blobs + [rng.uniform(-3, 3, size=(40, 2)), np.repeat([[2.5, -2.5]], 6, axis=0)])
    df = _points(spark, x[:, 0], x[:, 1])
    got = clustering.dbscan(df, "id", ["x", "y"], eps=0.19, min_samples=5).orderBy("id").collect()
    labels, nb, core = brute_dbscan(x, 0.19, 5)
    assert [r.cluster for r in got] == list(labels)
    assert [r.neighbours for r in got] == list(nb)
    assert [r.kind == "core" for r in got] == list(core)


def test_dbscan_across_tiles_equals_brute_force(spark):
    """Chains of points through many cells and both signs of the coordinates, with far more points than a box holds."""
    rng = np.random.default_rng(8)
    x = np.vstack([rng.uniform(-1.2, 1.2, (900, 2)), np.column_stack([np.arange(-4, 4, 0.06), np.full(134, 1.5)])])
    got = clustering.dbscan(_points(spark, x[:, 0], x[:, 1]), "id", ["x", "y"], eps=0.19, min_samples=5).orderBy("id").collect()
    labels, nb, _ = brute_dbscan(x, 0.19, 5)
    assert [(r.cluster, r.neighbours) for r in got] == list(zip(labels, nb))


def test_neighbour_pairs_are_symmetric_and_complete(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(0, 0.3, size=(120, 2))
    pairs = clustering.candidate_pairs(_points(spark, x[:, 0], x[:, 1]), "id", ["x", "y"], 0.19).collect()
    got = {(r.a, r.b) for r in pairs}
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    want = {(i, j) for i in range(len(x)) for j in range(len(x)) if d2[i, j] <= 0.19 ** 2}
    assert got == want


def test_lloyd_k1_and_k2_hand_values(spark):
    df = _points(spark, [0, 2, 10, 12])
    a1, _ = clustering.kmeans_fit(df, ["x", "y"], [(6.0, 0.0)], 20)
    assert a1.agg({"dist2": "sum"}).first()[0] == pytest.approx(104.0)
    a2, _ = clustering.kmeans_fit(df, ["x", "y"], [(0.0, 0.0), (2.0, 0.0)], 20)
    assert a2.agg({"dist2": "sum"}).first()[0] == pytest.approx(4.0)
    assert sorted(r.cluster for r in a2.collect()) == [0, 0, 1, 1]


def test_lloyd_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, size=(300, 2))
    df = _points(spark, x[:, 0], x[:, 1]).cache()
    init = clustering.mllib_centres(df, ["x", "y"], 5, seed=1)
    assigned, _ = clustering.kmeans_fit(df, ["x", "y"], init, 300)
    rows = assigned.collect()
    lab = np.array([r.cluster for r in sorted(rows, key=lambda r: r.id)])
    centres = np.array([x[lab == j].mean(0) for j in sorted(set(lab))])
    nearest = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert (np.array(sorted(set(lab)))[nearest] == lab).all()
