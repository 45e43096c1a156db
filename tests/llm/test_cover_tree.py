import pickle

import numpy as np
from rows import stored

from tidewater.llm.cover_tree import RADII, CoverTree, close_pairs, link_embeddings
from tidewater.llm.jobs import embedding_components


def by_hand(rows):
    """Compare all pairs."""
    sound = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    root = list(range(len(rows)))
    links = [0] * len(rows)
    for length in {len(rows[i][1]) for i in sound}:
        own = [i for i in sound if len(rows[i][1]) == length]
        unit = np.array([rows[i][1] for i in own], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in np.argwhere(unit @ unit.T >= 0.95):
            if a != b:
                links[own[a]] += 1
                low, high = sorted((root[own[a]], root[own[b]]))
                root = [low if r == high else r for r in root]
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((v, links[i], smallest[root[i]], v == smallest[root[i]]) for i, (v, _) in enumerate(rows))


def test_stored_embeddings(spark, base):
    rows = embedding_components(spark, base).collect()
    assert sorted(map(tuple, rows)) == by_hand(stored(base, "embeddings", "vec_id", "embedding"))


def test_planted_groups_in_small_blocks(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + rng.normal(size=8) * rng.choice([0, 0.1, 0.3])).tolist()) for i in range(400)]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0], [2.0], [-1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(v, e, "x") for v, e in rows], "vec_id long, embedding array<double>, digest string")
    assert sorted(map(tuple, link_embeddings(frame, block=100).collect())) == by_hand(rows)
    assert link_embeddings(frame.limit(0)).collect() == []


def test_stored_trees_skip_levels_that_merge_nothing():
    rng = np.random.default_rng(2)
    scattered = rng.normal(size=(400, 64))
    scattered[300:] = scattered[1:101] + rng.normal(size=(100, 64)) * 0.25
    grouped = rng.normal(size=(5, 64))[rng.integers(0, 5, 400)] + rng.normal(size=(400, 64)) * 0.3
    for vectors, top in ((scattered, len(RADII) - 1), (grouped, 0)):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        left, right = (pickle.loads(pickle.dumps(CoverTree(half))) for half in (unit[::3], unit[1::3]))
        assert left.top == right.top == top
        for other in (left, right):
            found = {(i, j) for a, b in close_pairs(left, other, 0.95) for i, j in zip(a, b)}
            assert found and found == set(map(tuple, np.argwhere(left.vectors @ other.vectors.T >= 0.95)))
