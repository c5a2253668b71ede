"""Neighbour lists and outlier factors against all distances in numpy."""

import numpy as np
import pytest

from quarry.operators import neighbours
from quarry.operators.neighbours import local_outlier_factor, neighbour_lists


def cloud(dims, seed=4):
    """Clusters of unequal density, a grid with many equal distances, far points, and copies."""
    rng = np.random.default_rng(seed)
    grid = np.stack(np.meshgrid(*[np.arange(4.0)] * 2), axis=-1).reshape(-1, 2)
    parts = [rng.normal(0, 0.1, (150, dims)), rng.normal(5, 2, (150, dims)), np.pad(grid, ((0, 0), (0, dims - 2))) - 20, rng.normal(0, 90, (6, dims))]
    points = np.concatenate(parts)
    return np.concatenate([points, points[:3], points[[200] * 12]])


def frame(spark, points):
    distinct, copies = np.unique(points, axis=0, return_counts=True)
    rows = [(i, p.tolist(), int(n)) for i, (p, n) in enumerate(zip(distinct, copies))]
    return distinct, copies, spark.createDataFrame(rows, "id long, v array<double>, n long").repartition(5)


def expected(points, k):
    """Factor of each point, straight from its definition, and for each its neighbours."""
    d = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    reach = np.sort(d, axis=1)[:, k - 1]
    near = [np.flatnonzero(row <= r) for row, r in zip(d, reach)]
    with np.errstate(divide="ignore"):
        density = np.array([1 / np.maximum(reach[own], d[i, own]).mean() for i, own in enumerate(near)])
    return [density[own].mean() / density[i] if np.isfinite(density[[i, *own]]).all() else None for i, own in enumerate(near)], near


@pytest.mark.parametrize("dims", [2, 16])
def test_equals_all_pairs(spark, dims, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 100)
    points = cloud(dims)
    distinct, copies, rows = frame(spark, points)
    place = {tuple(p): i for i, p in enumerate(distinct)}
    which = [place[tuple(p)] for p in points]
    factors, near = expected(points, 7)
    lists = {}
    for r in neighbour_lists(rows, 7).collect():
        lists.setdefault(r.id, {})[r.other] = r.n
    for i, own in zip(which, near):
        ids, n = np.unique([which[j] for j in own], return_counts=True)
        assert lists[i] == dict(zip(ids.tolist(), n.tolist()))
    found = {r.id: r.lof for r in local_outlier_factor(rows, 7).collect()}
    assert len(found) == len(distinct) and None in factors
    for i, want in zip(which, factors):
        assert found[i] == (None if want is None else pytest.approx(want, rel=1e-9))


def test_few_points(spark):
    _, _, rows = frame(spark, np.array([[0.0, 1.0], [0.0, 1.0], [2.0, 2.0]]))
    assert [r.lof for r in local_outlier_factor(rows, 3).collect()] == [None, None]
    assert all(r.lof is not None for r in local_outlier_factor(rows.withColumn("n", rows.n * 0 + 1), 1).collect())
    assert local_outlier_factor(rows.limit(0), 3).count() == 0


def test_clusters_in_many_dimensions_are_searched_apart(spark, monkeypatch):
    """Points are compared with their own cluster, whose cells are few, and hardly with the others."""
    rng = np.random.default_rng(8)
    points = np.repeat(rng.normal(0, 1.1, (30, 32)), 60, axis=0) + rng.normal(0, 0.6, (1800, 32)) + 50
    _, _, rows = frame(spark, points)
    sent, searched = [], neighbours._searched
    monkeypatch.setattr(neighbours, "_searched", lambda members, queries, k: sent.append(queries.count()) or searched(members, queries, k))
    lists = {}
    for r in neighbour_lists(rows, 5).collect():
        lists.setdefault(r.id, set()).add(r.other)
    _, near = expected(np.unique(points, axis=0), 5)
    assert lists == {i: set(own.tolist()) for i, own in enumerate(near)}
    assert sent[0] == 1800 and sent[1] < 5 * 1800


def test_points_without_finite_place(spark):
    """They are nobody's neighbours, and don't keep others from finding theirs."""
    points = np.arange(40.0).reshape(20, 2)
    points[3, 1], points[7, 0] = np.nan, np.inf
    _, _, rows = frame(spark, points)
    kept = np.flatnonzero(np.isfinite(np.unique(points, axis=0)).all(axis=1)).tolist()
    found = neighbour_lists(rows, 2).collect()
    assert {r.id for r in found} == {r.other for r in found} == set(kept)
