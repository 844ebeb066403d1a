"""Clusters and near copies of vectors, against plain full searches."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from encore.llm.centroids import clusters
from encore.llm.graphs import Graph
from encore.llm.near_vectors import near_copies_of_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, near string"


def vectors(dim: int) -> list[tuple]:
    """Made-up vectors: a few bunches, exact copies, ties, unusable ones and repeated ids.
    Two columns have names that are used inside."""
    r = np.random.default_rng(5)
    centres = r.normal(size=(6, dim))
    rows = [centres[i % 6] + r.normal(size=dim) * (0.02 if i % 3 else 0.5) for i in range(300)]
    rows += [rows[0]] * 40 + [np.zeros(dim), np.full(dim, 0.25), np.full(dim, -0.25)]
    out = [(i * 7 % 1009, x.tolist(), 0, "n") for i, x in enumerate(rows)]
    bad = [[math.nan] * dim, [math.inf] + [0.0] * (dim - 1), [None] + [1.0] * (dim - 1), [1.0] * (dim + 1), [], None, [3e38] * dim]
    return [*out, *out[:2], (None, rows[1].tolist(), None, None), *((2000 + i, x, 0, "n") for i, x in enumerate(bad))]


def usable(rows, dim):
    return [(i, np.array(x, np.float32)) for i, x, *_ in rows if x is not None and len(x) == dim and None not in x and np.isfinite(np.array(x, np.float32)).all()]


def plain_clusters(rows, dim, k, rounds):
    rows = [(i, np.floor(x.astype(float) * 1024).astype(int)) for i, x in usable(rows, dim) if np.abs(x).max() < 1e30]
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1].tolist()))
    points, x = np.array([v for _, v in order[:k]]), np.array([v for _, v in rows])
    for left in range(rounds, -1, -1):
        far = ((x[:, None] - points[None]) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        if left:
            points = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else p for c, p in enumerate(points)])
    far = far.min(axis=1)
    return [(i, int(c), int(d), int(far[near == c].sum()), int(far.sum()), hashlib.sha256(",".join(map(str, points[c])).encode()).hexdigest()) for (i, _), c, d in zip(rows, near, far, strict=True)]


@pytest.mark.parametrize(("dim", "k", "rounds"), [(64, 8, 10), (3, 40, 4), (2, 1, 2)])
def test_clusters(spark, dim, k, rounds):
    rows = vectors(dim)
    got = clusters(spark.createDataFrame(rows, SCHEMA).repartition(3), k, rounds, dim).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_clusters(rows, dim, k, rounds)))


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [f(empty).count() for f in (clusters, near_copies_of_vectors)] == [0, 0]


@pytest.mark.parametrize("shard", [1 << 15, 60])
def test_near_copies(spark, monkeypatch, shard):
    monkeypatch.setattr("encore.llm.near_vectors.SHARD", shard)
    monkeypatch.setattr("encore.llm.near_vectors.QUERIES", 2 * shard)
    rows = vectors(64)
    one = {i: x.astype(float) for i, x in usable(rows, 64) if i is not None and x.any()}
    ids, x = list(one), np.array(list(one.values()))
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    component = {i: i for i, *_ in rows if i is not None}
    for _ in ids:
        new = {i: min(component[ids[k]] for k in np.flatnonzero(near[at])) for at, i in enumerate(ids)}
        if all(component[i] == c for i, c in new.items()):
            break
        component |= new
    links = {i: int(near[at].sum()) - 1 for at, i in enumerate(ids)}
    want = [(i, links.get(i, 0), component.get(i), i is None or component[i] == i) for i, *_ in rows]
    got = near_copies_of_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_graph_finds_most_neighbours():
    r = np.random.default_rng(2)
    x = np.repeat(r.normal(size=(900, 16)), r.integers(1, 9, 900), axis=0)
    x += r.normal(size=x.shape) * 0.1
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)
    a, b = Graph(x).within(x, 0.9, 16)
    want = set(zip(*np.nonzero(x @ x.T >= 0.9), strict=True))
    assert len(set(zip(a, b, strict=True)) & want) > 0.97 * len(want)
