"""Near-duplicate vectors on small made-up tables, against comparing all pairs."""

import numpy as np
import pytest

from shoplens.llm import cover_tree


def clustered(rng, width=12):
    """Lone vectors, tight and loose groups, copies and a chain."""
    lone = rng.normal(size=(150, width))
    tight = rng.normal(size=width) * 3 + rng.normal(size=(90, width)) * 0.02
    loose = np.concatenate([rng.normal(size=width) + rng.normal(size=(60, width)) * spread for spread in (0.1, 0.2, 0.4)])
    angles = np.arange(40) * 0.2
    chain = np.zeros((40, width))
    chain[:, 0], chain[:, 1] = np.cos(angles) * 5, np.sin(angles) * 5
    scaled = rng.normal(size=width) * np.arange(1, 81)[:, None]
    return np.concatenate([lone, tight, loose, lone[:30], lone[:10], lone[:10] * 2, chain, scaled]).astype("f4")


def all_pairs(vectors, cosine):
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    reach = np.arange(len(vectors))
    while True:
        lower = np.minimum(reach, np.where(near, reach, len(reach)).min(axis=1))
        if (lower == reach).all():
            return near.sum(axis=1), reach
        reach = lower


@pytest.mark.parametrize("cosine", [0.95, 0.7])
def test_forest_equals_comparing_all_pairs(monkeypatch, cosine):
    monkeypatch.setattr(cover_tree, "LEAF_POINTS", 3)
    monkeypatch.setattr(cover_tree, "DIRECT_PAIRS", 10)
    rng = np.random.default_rng(1)
    points = clustered(rng).astype("f8")
    points /= np.linalg.norm(points, axis=1)[:, None]
    weights = rng.integers(1, 5, len(points))
    near = points @ points.T >= cosine
    forest = cover_tree.Forest(points, weights)
    cut = 260
    one, other = forest.plant(0, cut), forest.plant(cut, len(points))
    linked, labels = forest.link(one, other, cosine)
    across = near.copy()
    across[:cut, :cut] = across[cut:, cut:] = False
    assert (linked == across @ weights).all()
    rows, columns = np.nonzero(across)
    assert (labels[rows] == labels[columns]).all()
    assert all(across[labels == label].any() for label in np.unique(labels[linked > 0]))
    linked, _ = forest.link(one, one, cosine)
    assert (linked[:cut] == near[:cut, :cut] @ weights[:cut] - weights[:cut]).all() and not linked[cut:].any()


def test_children_have_at_most_half_the_radius_of_their_node():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(900, 48)), rng.normal(size=48) + rng.normal(size=(300, 48)) * 0.1])
    points /= np.linalg.norm(points, axis=1)[:, None]
    forest = cover_tree.Forest(points, np.ones(len(points), dtype=np.int64))
    forest.plant(0, len(points))
    split = [(node, children) for node, children in zip(forest.nodes, forest.children, strict=True) if children]
    assert split and sorted(forest.order) == list(range(len(points)))
    for (_, radius, first, last), children in split:
        below = [forest.nodes[child] for child in children]
        assert max(node[1] for node in below) <= radius / 2
        assert [node[2] for node in below] + [last] == [first] + [node[3] for node in below]


def test_links_are_decided_in_double_precision():
    """Cosines that differ from the limit by less than single precision can tell."""
    rng = np.random.default_rng(4)
    cosines = 0.95 + np.tile([1e-9, -1e-9], 100)
    one = np.eye(200, 400)
    other = one * cosines[:, None] + np.eye(200, 400, 200) * np.sqrt(1 - cosines ** 2)[:, None]
    close = np.eye(1, 400, 399) + rng.normal(size=(100, 400)) * 1e-6
    points = np.concatenate([one, other, close / np.linalg.norm(close, axis=1)[:, None]])
    forest = cover_tree.Forest(points, np.ones(len(points), dtype=np.int64))
    root = forest.plant(0, len(points))
    linked, _ = forest.link(root, root, 0.95)
    assert linked.tolist() == [1, 0] * 200 + [99] * 100


@pytest.mark.parametrize("block", [8192, 40])
def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK_POINTS", block)
    vectors = clustered(np.random.default_rng(2))
    links, reach = all_pairs(vectors, 0.95)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    table = spark.createDataFrame(rows + [(900 + i, v, 1, "x") for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>, key int, cell string")
    found = sorted(map(tuple, cover_tree.near_duplicates(table).collect()))
    assert found == [(i, links[i], reach[i], i == reach[i]) for i in range(len(vectors))] + [
        (900 + i, 0, 900 + i, True) for i in range(len(odd))]


def test_near_duplicates_of_repeated_and_unnamed_rows(spark):
    rows = [(None, [1.0, 0.0]), (None, [0.0, 1.0]), (3, [1.0, 0.001]), (3, [1.0, 0.001]), (4, [2.0]), (5, [-1.0, 0.0])]
    found = cover_tree.near_duplicates(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 3, 3, False), (None, 0, None, True), (3, 3, 3, True), (3, 3, 3, True), (4, 3, 3, False), (5, 0, 5, True)]))
    assert cover_tree.near_duplicates(spark.createDataFrame([], "vec_id int, embedding array<double>")).count() == 0
