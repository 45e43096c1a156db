"""Random forests grown partly over the whole table and partly inside tasks."""

import numpy as np
import pytest

from tidewater.operators import forest


def share_right(df, fitted, label="label"):
    rows = forest.predict(df, fitted, "predicted").collect()
    return sum(r[label] == r["predicted"] for r in rows) / len(rows)


def depth(tree, at=0):
    child = int(tree["child"][at])
    return 0 if tree["feature"][at] < 0 else 1 + max(depth(tree, child), depth(tree, child + 1))


@pytest.fixture(scope="module")
def rings(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4000, 3))
    rows = [(i, *map(float, p), "abc"[min(int(np.hypot(p[0], p[1]) * 1.5), 2)]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, a double, b double, noise double, label string")


def test_trees_go_as_deep_as_the_rows_allow(spark):
    # neighbours always differ, so the purest cut takes one value off an end: a tree of about a hundred levels
    rows = [(100 * v + i, float(v), "xy"[v % 2]) for v in range(100) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, v double, label string")
    assert share_right(df, forest.fit_forest(df, "id", ["v"], "label", num_trees=5)) == 1.0


@pytest.mark.parametrize("node_rows", [forest.NODE_ROWS, 1000])
def test_nodes_of_any_size_are_split_alike(rings, node_rows):
    train, test = rings.where("id % 4 > 0"), rings.where("id % 4 = 0")
    fitted = forest.fit_forest(train, "id", ["a", "b", "noise"], "label", num_trees=10, node_rows=node_rows)
    assert share_right(test, fitted) > 0.9
    assert share_right(train, fitted) > 0.99
    again = forest.fit_forest(train.repartition(3), "id", ["a", "b", "noise"], "label", num_trees=10, node_rows=node_rows)
    assert all((t == u).all() for t, u in zip(fitted.trees, again.trees))


def test_the_steps_before_training_run_once(spark, rings):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    forest.fit_forest(rings.mapInArrow(counted, rings.schema), "id", ["a", "b"], "label", num_trees=3, node_rows=1000)
    assert seen.value == rings.count()


def test_depth_limit_holds_across_both_kinds_of_nodes(rings):
    for node_rows in (forest.NODE_ROWS, 1000):
        fitted = forest.fit_forest(rings, "id", ["a", "b"], "label", num_trees=3, max_depth=3, node_rows=node_rows)
        assert {depth(t) for t in fitted.trees} == {3}


def test_a_stored_forest_is_read_back_whole(spark, rings, tmp_path):
    fitted = forest.fit_forest(rings, "id", ["a", "b"], "label", num_trees=3)
    forest.save_forest(spark, fitted, str(tmp_path / "forest"))
    read = forest.load_forest(spark, str(tmp_path / "forest"))
    assert read.cuts == fitted.cuts and read.labels == ("a", "b", "c")
    assert all((t == u).all() for t, u in zip(fitted.trees, read.trees))
