"""Exact near-duplicate pairs of embeddings by dual traversal of cover trees.

Vectors are scaled to length one, where a cosine is a distance.  A tree has
nested levels of nodes whose radii halve from level to level, down to single
vectors.  Two trees are compared from the top: a pair of nodes is dropped when
even its closest vectors must be too far apart, and otherwise replaced by the
pairs of its children, until single vectors are left and their cosine decides.

Equal vectors count as one with a weight.  The others are dealt into blocks of
bounded size.  Each block's tree is built once; bundles of trees then meet, and
each pair of bundles is one task.  All vectors are compared with all others in
this way, and only sums per vector leave a task.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint, ship_package

from .components import components

COSINE = 0.95
BLOCK = 4096
RADII = (1.0, 0.5, 0.25, 0.125)
BUNDLE = 1024  # trees sent together, times the length of their vectors
BUNDLES = 16  # at least so many bundles, if there are as many trees, so that all cores have pairs of them
_PAIRS = 1 << 18  # node pairs looked at together


class CoverTree:
    """Levels of nodes over unit vectors; every level's nodes are among the next one's."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rough = vectors.astype(np.float32)  # good enough to choose nodes; their radii are exact
        close = rough @ rough.T
        count = len(vectors)
        centres = np.zeros(0, np.int64)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # nodes, radius of each, parent of each
        above = None
        for radius in RADII:
            near = close >= 1 - radius * radius / 2
            covered = near[centres].any(axis=0) if len(centres) else np.zeros(count, bool)
            added = []
            for point in np.flatnonzero(~covered):
                if not covered[point]:
                    added.append(point)
                    covered |= near[point]
            centres = np.concatenate([centres, np.array(added, np.int64)])
            owner = self._nearest(close, centres, above)
            self.levels.append(self._level(centres, owner, above))
            above = owner
        self.levels.append(self._level(np.arange(count), np.arange(count), above))

    @property
    def top(self) -> int:
        """Where a traversal begins: the first level that halves the vectors, or else the last one above them."""
        return next((k for k in range(len(RADII)) if 2 * len(self.levels[k][0]) <= len(self.vectors)), len(RADII) - 1)

    @staticmethod
    def _nearest(close: np.ndarray, centres: np.ndarray, above: np.ndarray | None) -> np.ndarray:
        """Each vector's closest centre among those that share its node one level up."""
        count = close.shape[0]
        found = np.zeros(count, np.int64) if above is None else above.copy()  # a node is its own first child
        parents = found[centres]
        order, members = np.argsort(parents, kind="stable"), np.delete(np.arange(count), centres)
        members = members[np.argsort(found[members], kind="stable")]
        bounds, ends = (np.searchsorted(keys, np.arange(count + 1)) for keys in (parents[order], found[members]))
        for node in np.flatnonzero((np.diff(bounds) > (above is not None)) & (np.diff(ends) > 0)):
            own, inside = centres[order[bounds[node]:bounds[node + 1]]], members[ends[node]:ends[node + 1]]
            found[inside] = own[close[np.ix_(inside, own)].argmax(axis=1)]
        found[centres] = centres
        return found

    def _level(self, nodes: np.ndarray, owner: np.ndarray, above: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        radius = np.zeros(len(owner))
        np.maximum.at(radius, owner, np.linalg.norm(self.vectors - self.vectors[owner], axis=1))
        parent = above[nodes] if above is not None else np.full(len(nodes), -1)
        order = np.argsort(parent, kind="stable")
        return nodes[order], radius, parent[order]


def close_pairs(left: CoverTree, right: CoverTree, cosine: float):
    """Yield arrays (i, j) of vectors of the two trees whose cosine is at least ``cosine``."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    level = max(left.top, right.top)

    def descend(level: int, a: np.ndarray, b: np.ndarray):
        cos = np.einsum("ij,ij->i", left.vectors[a], right.vectors[b])
        if level == len(RADII):
            kept = cos >= cosine
            yield a[kept], b[kept]
            return
        bound = left.levels[level][1][a] + right.levels[level][1][b] + reach
        kept = np.sqrt(np.maximum(2 - 2 * cos, 0)) <= bound
        yield from expand(level, a[kept], b[kept])

    def expand(level: int, a: np.ndarray, b: np.ndarray):
        (nodes_a, _, parent_a), (nodes_b, _, parent_b) = left.levels[level + 1], right.levels[level + 1]
        first_a, last_a = np.searchsorted(parent_a, a), np.searchsorted(parent_a, a, side="right")
        first_b, last_b = np.searchsorted(parent_b, b), np.searchsorted(parent_b, b, side="right")
        counts = (last_a - first_a) * (last_b - first_b)
        group = np.cumsum(counts) // _PAIRS
        for start, end in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))(
                np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(a)]]))):
            size = counts[start:end]
            pair = np.repeat(np.arange(start, end), size)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            width = (last_b - first_b)[pair]
            yield from descend(level + 1, nodes_a[first_a[pair] + place // np.maximum(width, 1)],
                               nodes_b[first_b[pair] + place % np.maximum(width, 1)])

    # the topmost nodes in single precision, with room for its rounding; lone vectors apart, as they reach least
    slack = 1.2e-7 * (left.vectors.shape[1] + 2)
    for a, wide_a in _by_width(left, level):
        for b, wide_b in _by_width(right, level):
            least = np.float32(1 - min(wide_a + wide_b + reach, 2.0) ** 2 / 2 - slack)
            columns = right.vectors[b].astype(np.float32).T
            for start in range(0, len(a), 256):
                rows = a[start:start + 256]
                found = np.flatnonzero(left.vectors[rows].astype(np.float32) @ columns >= least)
                for first in range(0, len(found), _PAIRS):
                    i, j = np.divmod(found[first:first + _PAIRS], len(b))
                    yield from descend(level, rows[i], b[j])


def _by_width(tree: CoverTree, level: int) -> list[tuple[np.ndarray, float]]:
    """A level's nodes without and with a radius, and the largest radius of each kind."""
    nodes, radius, _ = tree.levels[level]
    lone = radius[nodes] == 0
    return [(part, radius[part].max()) for part in (nodes[lone], nodes[~lone]) if len(part)]


def _build(table: pa.Table) -> pa.Table:
    """The tree of one block, with the keys and weights of its vectors."""
    ids, weights = (table[c].to_numpy() for c in ("digest", "weight"))
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    stored = pickle.dumps((ids, weights, CoverTree(vectors)), protocol=5)
    return pa.table({c: table[c][:1] for c in ("length", "block", "bundles")} | {"tree": pa.array([stored], pa.binary())})


def _links(one: tuple, other: tuple, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link counts between two trees, and for each linked vector the first one it is connected with."""
    same = one is other
    ids = one[0] if same else np.concatenate([one[0], other[0]])
    weights = one[1] if same else np.concatenate([one[1], other[1]])
    links, label, found = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for i, j in close_pairs(one[2], other[2], cosine):
        if same:
            i, j = i[i != j], j[i != j]
        else:
            j = j + len(one[0])
            np.add.at(links, j, weights[i])
        np.add.at(links, i, weights[j])
        if len(i):
            found.append((i, j))
    if found:
        i, j = map(np.concatenate, zip(*found))
        while True:
            before = label.copy()
            np.minimum.at(label, i, before[j])
            np.minimum.at(label, j, before[i])
            if (label == before).all():
                break
    told = links > 0
    return ids[told], links[told], ids[label[told]]


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the trees of two bundles, or within one."""
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    bundles = table["bundle"].to_pylist()
    trees = [pickle.loads(tree.as_buffer()) for tree in table["tree"]]
    left, right = ([tree for tree, bundle in zip(trees, bundles) if bundle == side] for side in (low, high))
    pairs = [(a, b) for k, a in enumerate(left) for b in (left[k:] if low == high else right)]
    found = [_links(a, b, cosine) for a, b in pairs] or [(np.zeros(0, np.int64),) * 3]
    return pa.table(dict(zip(("digest", "links", "first"), map(np.concatenate, zip(*found)))))


def link_embeddings(embeddings: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and name the groups they form.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links, its own
    included), kept (vec_id is the component_id).

    Vectors that are NULL, empty or zero, or hold NULL or non-finite numbers,
    link with nothing; nor do vectors of different lengths link.  Rows that
    share an id count as vectors of their own.
    """
    value = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda total, x: total + x * x))
    sound = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    read = embeddings.select("vec_id", value.alias("value"), norm.alias("norm"), F.coalesce(~sound, F.lit(False)).alias("sound"))
    usable = F.col("sound") & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    read = reliable_checkpoint(read.select("vec_id", F.when(usable, F.xxhash64("value")).alias("digest"), F.when(
        usable, F.transform("value", lambda x: x / F.col("norm"))).alias("vector")))
    unique = (read.where("digest is not null").groupBy("digest")
              .agg(F.count("*").alias("weight"), F.first("vector").alias("vector")).withColumn("length", F.size("vector")))
    sizes = unique.groupBy("length").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    bundles = F.least("blocks", F.greatest(F.lit(BUNDLES), F.ceil(F.col("blocks") * F.col("length") / BUNDLE))).cast("int")
    dealt = unique.join(sizes, "length").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    # fixed numbers of tasks: few rows, but much work for each
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ship_package(embeddings.sparkSession)
    trees = (dealt.withColumn("bundles", bundles).repartition(tasks, "length", "block").groupBy("length", "block")
             .applyInArrow(_build, "length int, block int, bundles int, tree binary"))
    paired = (trees.withColumn("bundle", F.col("block") % F.col("bundles"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("bundles") - 1)))
              .select("length", F.least("bundle", "_other").alias("low"), F.greatest("bundle", "_other").alias("high"),
                      "bundle", "tree"))
    found = reliable_checkpoint(paired.repartition(tasks, "length", "low", "high").groupBy("length", "low", "high").applyInArrow(
        lambda table: _compare(table, cosine), "digest long, links long, first long"))
    parts = components(found.select(F.col("digest").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("digest").agg(F.sum("links").alias("links"))
    groups = (read.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"))
              .join(links, "digest", "left").join(parts.withColumnRenamed("node", "digest"), "digest", "left")
              .withColumn("component", F.coalesce("component", "digest")))
    smallest = groups.groupBy("component").agg(F.min("vec").alias("component_id"))
    groups = groups.join(smallest, "component").select(
        "digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (read.join(groups, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("digest").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
