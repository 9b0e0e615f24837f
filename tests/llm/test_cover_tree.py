"""Near-duplicate vectors equal a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import cover_tree
from paddock.llm.cover_tree import CoverTree, link_totals, near_duplicate_embeddings, near_vectors, nested_levels, radii, unit


def brute_force(ids, vectors, cosine=0.95):
    dims = max([len(v) for v in vectors if v], default=1)
    points, sound = np.zeros((len(ids), dims)), np.zeros(len(ids), bool)
    for i, v in enumerate(vectors):
        if v and None not in v and np.isfinite(v).all() and any(v):
            points[i, : len(v)] = np.array(v) / np.linalg.norm(v)
            sound[i] = True
    linked = (points @ points.T >= cosine) & sound & sound[:, None]
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        least = np.minimum(component, np.where(linked, component, max(ids) + 1).min(axis=1))
        if (least == component).all():
            return sorted((i, int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), component))
        component = least


def collected(frame):
    return sorted(map(tuple, frame.collect()))


@pytest.fixture
def clustered():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 8))
    points = [*rng.normal(size=(150, 8)), *(centres[i % 4] + rng.normal(size=8) * 0.1 * (1 + i % 4) for i in range(250))]
    return [np.float32(p).astype(float).tolist() for p in points]


@pytest.mark.parametrize("block_rows", [None, 60])
def test_equal_to_all_pairs_with_odd_vectors(spark, clustered, block_rows):
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), 1.0], [None, 1.0], [3.0], [1.0, 0.0], [-1.0], [1e30] * 8, [1e-30] * 8]
    vectors = clustered + [clustered[200]] * 40 + odd
    ids = np.random.default_rng(1).permutation(len(vectors)).tolist()
    table = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<float>")
    table = table.withColumn("key", F.lit("x")).withColumn("cell", F.lit(1)).withColumn("vector", F.lit(None))
    assert collected(near_vectors(table, block_rows=block_rows)) == brute_force(ids, vectors)


def test_exact_thresholds_empty_tables_and_repeated_ids(spark):
    schema = "vec_id long, embedding array<double>"
    # 20 * 19 / (20 * 20) is exactly 0.95
    rows = [(1, [20.0, 0.0, 0.0, 0.0, 0.0]), (2, [19.0, 5.0, 3.0, 2.0, 1.0]), (3, [18.9, 5.0, 3.0, 2.0, 2.0]), (9, [0.0, 1.0]), (9, [0.0, 1.0])]
    found = collected(near_vectors(spark.createDataFrame(rows, schema)))
    assert found == [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False), (9, 1, 9, True), (9, 1, 9, True)]
    assert near_vectors(spark.createDataFrame([], schema)).collect() == []
    assert collected(near_vectors(spark.createDataFrame([(1, None)], schema))) == [(1, 0, 1, True)]


def test_nodes_lie_within_the_radius_of_their_centre(clustered):
    points = unit(np.array(clustered))
    order, level = nested_levels(points, 0.3)
    assert sorted(order) == list(range(len(points)))
    for depth, radius in enumerate(radii(0.3)):
        starts = np.flatnonzero(level <= depth)
        for start, end in zip(starts, [*starts[1:], len(order)]):
            assert np.linalg.norm(points[order[start:end]] - points[order[start]], axis=1).max() <= radius + 1e-9


def test_vectors_that_lie_apart_are_not_opened_pair_by_pair(monkeypatch):
    rng, opened, original = np.random.default_rng(8), [], cover_tree._open
    points = np.repeat(rng.normal(size=(400, 64)), 5, axis=0) + rng.normal(size=(2000, 64)) * 0.6  # loose groups, none linked
    points = np.concatenate((points, points[:500] + rng.normal(size=(500, 64)) * 0.2))
    points = unit(rng.permutation(points))
    sides = []
    for half in (points[:1300], points[1300:]):
        order, level = nested_levels(half, 0.1**0.5)
        sides.append(CoverTree(half[order], level, 0.1**0.5))

    def counting(x, y, depth, a, b, cosine):
        opened.append(len(a))
        return original(x, y, depth, a, b, cosine)

    monkeypatch.setattr(cover_tree, "_open", counting)
    for x, y in ((sides[0], sides[0]), (sides[0], sides[1])):
        links, _ = link_totals(x, y, np.ones(len(x.points), int), np.ones(len(y.points), int), 0.95)
        linked = x.points @ y.points.T >= 0.95
        want = linked.sum(axis=1) if x is y else np.concatenate((linked.sum(axis=1), linked.sum(axis=0)))
        assert links.tolist() == want.tolist()
    assert sum(opened) < 20 * len(points)


def test_all_embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids = [r[0] for r in rows]
    if len(set(ids)) == len(ids):
        assert collected(near_duplicate_embeddings(spark, odd)) == brute_force(ids, [r[1] for r in rows])
    else:
        assert near_duplicate_embeddings(spark, odd).count() == len(rows)
