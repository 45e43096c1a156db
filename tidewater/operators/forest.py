"""Random forests whose trees may grow as deep as the rows allow.

Counting every bin of every node over the whole table is wasteful once nodes
hold a few rows each, and deep trees have many of those.  Here only nodes with
more than ``NODE_ROWS`` rows are split by counts gathered over the whole table;
the rows of a smaller node travel to one task, which grows the rest of its
branch.  Both follow the same rule: Gini impurity, and a random choice of the
features that still vary in the node.

Each tree sees its own bootstrap sample: a row counts Poisson(1) times, drawn
from the seed, the tree and the row's key alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint, ship_package

NODE_ROWS = 1 << 21  # sampled rows of a node that one task may take
_CELLS = 1 << 20     # counts held at once while a task splits nodes
_TIMES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])  # Poisson(1), cumulated


@dataclass(frozen=True)
class Forest:
    """``cuts`` are the bin borders of each feature; a row goes right where its bin is above the node's cut."""
    features: tuple[str, ...]
    labels: tuple[str, ...]
    cuts: tuple[tuple[float, ...], ...]
    trees: tuple[np.ndarray, ...] = ()

    @property
    def node(self) -> np.dtype:
        return np.dtype([("feature", "i2"), ("cut", "i2"), ("child", "i4"), ("votes", "f4", (len(self.labels),))])

    @property
    def bins(self) -> int:
        return 1 + max(map(len, self.cuts))

    def binned(self, columns: list[pa.Array]) -> np.ndarray:
        small = np.min_scalar_type(max(self.bins, len(self.labels)))
        values = [c.to_numpy(zero_copy_only=False).astype(float) for c in columns]
        return np.stack([np.searchsorted(cut, v).astype(small) for cut, v in zip(self.cuts, values)], axis=1)


def bin_cuts(df: DataFrame, feature: str, max_bins: int) -> tuple[float, ...]:
    """Borders between all values of a feature, or between ``max_bins`` equal shares where it has more values."""
    known = df.select(F.col(feature).cast("double").alias("v")).where("v is not null")
    values = sorted(r["v"] for r in known.distinct().limit(max_bins + 1).collect())
    if len(values) <= max_bins:
        return tuple((a + b) / 2 for a, b in zip(values, values[1:]))
    shares = [i / max_bins for i in range(1, max_bins)]
    return tuple(sorted(set(known.agg(F.percentile_approx("v", shares, 100 * max_bins)).first()[0])))


def _start(seed: int, tree: int) -> np.uint64:
    return np.random.default_rng([seed, tree]).integers(1 << 63, dtype=np.uint64)


def _draw(keys: np.ndarray, start: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the rows in a tree's sample, and how often each of them counts."""
    h = keys.view(np.uint64) ^ start
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # mixes all bits of the key
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    share = (h >> np.uint64(11)) / 2.0 ** 53
    drawn = np.flatnonzero(share >= _TIMES[0])
    return drawn, np.searchsorted(_TIMES, share.take(drawn), side="right")


def _values(x: np.ndarray, features: np.ndarray) -> np.ndarray:
    """One value of every row: that of the feature named for it."""
    return x.ravel().take(np.arange(0, x.size, x.shape[1]) + features)


def _paths(tree: np.ndarray) -> np.ndarray:
    """Each node as one number, so that a row's way down reads one value per level.

    Child, cut and feature of an inner node; for leaves -1, -2 and so on.
    """
    inner = tree["feature"] >= 0
    step = (tree["child"].astype(np.int64) << 32) | (tree["cut"].astype(np.int64) << 16) | tree["feature"]
    return np.where(inner, step, -np.cumsum(~inner))


def _leaf_of(paths: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The node where each row's way down ends."""
    at = np.zeros(len(x), np.int64)
    live, here, values = np.arange(len(x)), at, x.ravel()
    while len(live):
        step = paths.take(here)
        inner = np.flatnonzero(step >= 0)
        if len(inner) < len(live):
            at[live] = here
            live, step = live.take(inner), step.take(inner)
        here = (step >> 32) + (values.take(live * x.shape[1] + (step & 0xFFFF)) > ((step >> 16) & 0xFFFF))
    return at


def _best_cuts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node the purest cut of one feature and its score (-1: the feature does not vary); counts are (node, bin, class)."""
    left = counts.cumsum(axis=1, dtype=float)
    right = left[:, -1:] - left
    n_left, n_right = left.sum(axis=2), right.sum(axis=2)
    score = (left ** 2).sum(axis=2) / np.maximum(n_left, 1) + (right ** 2).sum(axis=2) / np.maximum(n_right, 1)
    score[(n_left == 0) | (n_right == 0)] = -1
    cut = score.argmax(axis=1)
    return cut, score[np.arange(len(cut)), cut]


def grow(forest: Forest, x: np.ndarray, y: np.ndarray, times: np.ndarray, max_depth: int | None, tried: int,
         rng: np.random.Generator) -> np.ndarray:
    """The branch below one node as an array of nodes, level by level; its rows are binned and weighted."""
    classes, bins = len(forest.labels), forest.bins
    levels, used, at = [], 1, np.zeros(len(x), np.int64)
    while True:
        counts = np.bincount(at * classes + y, times, (at[-1] + 1) * classes).reshape(-1, classes)
        level = np.zeros(len(counts), forest.node)
        level["feature"], level["votes"] = -1, counts / counts.sum(axis=1, keepdims=True)
        levels.append(level)
        first = np.searchsorted(at, np.arange(len(counts) + 1))
        varied = np.maximum.reduceat(x, first[:-1]) > np.minimum.reduceat(x, first[:-1])
        split = varied.any(axis=1) & ((counts > 0).sum(axis=1) > 1)
        if not split.any() or len(levels) - 1 == max_depth:
            return np.concatenate(levels)
        keep = split[at]
        if not keep.all():
            x, y, times, at = x[keep], y[keep], times[keep], at[keep]
        at = (np.cumsum(split) - 1)[at]
        order = np.argsort(np.where(varied[split], rng.random((split.sum(), x.shape[1])), 2), axis=1)
        feature, cut, best = order[:, 0].copy(), np.zeros(len(order), np.int64), np.full(len(order), -1.0)
        step = max(1, _CELLS // (bins * classes))
        for a in range(0, len(order), step):
            part = slice(*np.searchsorted(at, [a, a + step]))
            nodes, size = at[part], min(step, len(order) - a)
            for f in order[a:a + step, :tried].T:
                cell = ((nodes - a) * bins + _values(x[part], f[nodes - a])) * classes + y[part]
                c, score = _best_cuts(np.bincount(cell, times[part], size * bins * classes).reshape(size, bins, classes))
                better = np.flatnonzero(score > best[a:a + step])
                feature[a + better], cut[a + better], best[a + better] = f[better], c[better], score[better]
        level["feature"][split], level["cut"][split] = feature, cut
        level["child"][split] = used + 2 * np.arange(len(order))
        used += 2 * len(order)
        at = 2 * at + (_values(x, feature[at]) > cut[at])
        order = np.argsort(at, kind="stable")
        x, y, times, at = x.take(order, axis=0), y.take(order), times.take(order), at.take(order)


def fit_forest(df: DataFrame, key: str, features: list[str], label: str, num_trees: int = 100,
               max_depth: int | None = None, seed: int = 77, max_bins: int = 128, node_rows: int = NODE_ROWS) -> Forest:
    """Fit ``num_trees`` trees on the labelled rows of ``df``, trying the square root of the features at every node."""
    ship_package(df.sparkSession)
    # every level of large nodes reads all rows again: keep them, not the steps that lead to them
    df = reliable_checkpoint(df.where(F.col(label).isNotNull()).select(
        F.xxhash64(key).alias("_key"), *[F.col(f).cast("double").alias(f) for f in features], label))
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    labels = sorted(sizes)
    forest = Forest(tuple(features), tuple(labels), tuple(bin_cuts(df, f, max_bins) for f in features))
    rows = df.select("_key", *features, (F.array_position(F.lit(labels), F.col(label)) - 1).cast("int").alias("y"))
    tried = math.ceil(math.sqrt(len(features)))
    tops, open_nodes = _grow_tops(forest, rows, sum(sizes.values()), num_trees, max_depth, tried, seed, node_rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, leaf, x, y, times in _samples(forest, batches, tops, seed):
            order = np.argsort(leaf.astype(np.int32), kind="stable")
            packed = np.column_stack([x, y.astype(x.dtype), times.astype(x.dtype)]).take(order, axis=0)
            nodes, first = np.unique(leaf.take(order), return_index=True)
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([tree] * len(nodes), pa.int32()), "node": pa.array(nodes, pa.int32()),
                "rows": pa.array([part.tobytes() for part in np.split(packed, first[1:])], pa.binary())})

    def branch(group: pa.Table) -> pa.Table:
        tree, node = group["tree"][0].as_py(), group["node"][0].as_py()
        small = np.min_scalar_type(max(forest.bins, len(labels)))
        packed = np.frombuffer(b"".join(group["rows"].to_pylist()), small).reshape(-1, len(features) + 2)
        depth = None if max_depth is None else max_depth - open_nodes.get((tree, node), 0)
        grown = grow(forest, packed[:, :-2], packed[:, -2].astype(np.int64), packed[:, -1].astype(float), depth, tried,
                     np.random.default_rng([seed, tree, node]))
        return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()),
                         "nodes": pa.array([grown.tobytes()], pa.binary())})

    tasks = max(num_trees, len(open_nodes))
    dealt = rows.mapInArrow(deal, "tree int, node int, rows binary").repartition(tasks, "tree", "node")
    trees = list(tops)
    for r in dealt.groupBy("tree", "node").applyInArrow(branch, "tree int, node int, nodes binary").collect():
        grown, tree = np.frombuffer(r["nodes"], forest.node).copy(), trees[r["tree"]]
        grown["child"][grown["feature"] >= 0] += len(tree) - 1
        trees[r["tree"]] = np.concatenate([tree, grown[1:]])
        trees[r["tree"]][r["node"]] = grown[0]
    return replace(forest, trees=tuple(trees))


def _samples(forest: Forest, batches, tops: list[np.ndarray], seed: int):
    """Per batch and tree: the rows in its sample, how often, and the node of ``tops`` where each one is."""
    trees = [(tree, _start(seed, tree), _paths(top)) for tree, top in enumerate(tops)]
    for batch in batches:
        keys, *columns, y = batch.columns
        x, y, keys = forest.binned(columns), y.to_numpy(), keys.to_numpy()
        for tree, start, paths in trees:
            drawn, times = _draw(keys, start)
            if len(drawn):
                sample = x.take(drawn, axis=0)
                yield tree, _leaf_of(paths, sample), sample, y.take(drawn), times


def _grow_tops(forest: Forest, rows: DataFrame, n: int, num_trees: int, max_depth: int | None, tried: int, seed: int,
               node_rows: int) -> tuple[list[np.ndarray], dict[tuple[int, int], int]]:
    """Split nodes of more than ``node_rows`` rows by counts over the whole table, one level of all trees at a time.

    Returns the trees so far and the depth of every node left to grow.
    """
    classes, bins, width = len(forest.labels), forest.bins, len(forest.features)
    root = np.zeros(1, forest.node)
    root["feature"] = -1
    tops = [root] * num_trees
    depth = {(tree, 0): 0 for tree in range(num_trees)}
    large = set(depth) if n > node_rows and max_depth != 0 else set()

    while large:
        def count(batches: Iterator[pa.RecordBatch], tops=tops, large=large) -> Iterator[pa.RecordBatch]:
            nodes = [[node for node in range(len(top)) if (tree, node) in large] for tree, top in enumerate(tops)]
            places = [np.full(len(top), -1) for top in tops]
            for place, among in zip(places, nodes):
                place[among] = np.arange(len(among))
            found = [np.zeros((len(among), width, bins * classes), np.int64) for among in nodes]
            for tree, leaf, x, y, times in _samples(forest, batches, tops, seed):
                place = places[tree].take(leaf)
                here = np.flatnonzero(place >= 0)
                place, x, y, times = place.take(here), x.take(here, axis=0), y.take(here), times.take(here)
                for f in range(width):
                    cell = (place * width + f) * (bins * classes) + x[:, f] * np.int64(classes) + y
                    found[tree] += np.bincount(cell, times, found[tree].size).astype(np.int64).reshape(found[tree].shape)
            for tree, among in enumerate(nodes):
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([tree] * len(among), pa.int32()), "node": pa.array(among, pa.int32()),
                    "counts": pa.array([counts.tobytes() for counts in found[tree]], pa.binary())})

        def choose(group: pa.Table) -> pa.Table:
            tree, node = group["tree"][0].as_py(), group["node"][0].as_py()
            counts = sum(np.frombuffer(c, np.int64) for c in group["counts"].to_pylist()).reshape(width, bins, classes)
            cut, score = _best_cuts(counts)
            varied = np.flatnonzero(score >= 0)
            picked = np.random.default_rng([seed, tree, node, 1]).permutation(varied)[:tried]
            mixed = (counts[0].sum(axis=0) > 0).sum() > 1
            f = int(picked[score[picked].argmax()]) if len(picked) and mixed else -1
            left = int(counts[f, :cut[f] + 1].sum())
            return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()),
                             "feature": pa.array([f], pa.int32()), "cut": pa.array([int(cut[f])], pa.int32()),
                             "left": pa.array([left]), "right": pa.array([int(counts[0].sum()) - left])})

        chosen = rows.mapInArrow(count, "tree int, node int, counts binary").groupBy("tree", "node").applyInArrow(
            choose, "tree int, node int, feature int, cut int, left long, right long").collect()
        tops, large = list(tops), set()
        for r in sorted(chosen):
            tree, node = r["tree"], r["node"]
            if r["feature"] < 0:
                continue  # all rows are alike: the task that takes them makes one leaf
            top = np.concatenate([tops[tree], root, root])
            top["feature"][node], top["cut"][node], top["child"][node] = r["feature"], r["cut"], len(top) - 2
            tops[tree], below = top, depth.pop((tree, node)) + 1
            for child, size in ((len(top) - 2, r["left"]), (len(top) - 1, r["right"])):
                depth[tree, child] = below
                if size > node_rows and below != max_depth:
                    large.add((tree, child))
    return tops, depth


def predict(df: DataFrame, forest: Forest, out: str) -> DataFrame:
    """Add the label that most of the trees' votes go to; a tree's vote is split like the sampled rows of the leaf."""
    ship_package(df.sparkSession)
    model = replace(forest, trees=())
    shared = df.sparkSession.sparkContext.broadcast([(_paths(t), t["votes"][t["feature"] < 0]) for t in forest.trees])

    def vote(*columns: pa.Array) -> pa.Array:
        x = model.binned(columns)
        votes = np.zeros((len(x), len(model.labels)))
        for paths, leaves in shared.value:
            votes += leaves.take(-1 - paths.take(_leaf_of(paths, x)), axis=0)
        return pa.array(model.labels, pa.string()).take(pa.array(votes.argmax(axis=1)))

    return df.withColumn(out, F.arrow_udf(vote, "string")(*[F.col(f).cast("double") for f in forest.features]))


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Store the trees, one row each, with what is needed to read them."""
    about = "features array<string>, labels array<string>, cuts array<array<double>>"
    rows = [(i, t.tobytes(), list(forest.features), list(forest.labels), [list(c) for c in forest.cuts])
            for i, t in enumerate(forest.trees)]
    spark.createDataFrame(rows, f"tree int, nodes binary, {about}").write.mode("overwrite").parquet(path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["tree"])
    forest = Forest(tuple(rows[0]["features"]), tuple(rows[0]["labels"]), tuple(map(tuple, rows[0]["cuts"])))
    return replace(forest, trees=tuple(np.frombuffer(r["nodes"], forest.node) for r in rows))
