"""Near-copy links between documents by a grouped prefix join on word shingles.

A document is the set of its word shingles, ordered by hash.  Two sets that
share three quarters of their union hold common neighbours in this order near
its start, so the pairs of neighbours in each set's prefix serve as join keys.
Unlike single shingles, such pairs do not become frequent because many
documents quote the same line.

Documents with equal prefix and size form one group, and only groups are
matched.  Within a key, every group is first compared with the key's leading
group; most near copies are connected by that.  Only where a key still spans
several components are its groups compared with each other.  Every link is
verified on the whole sets.

A set of up to 65 shingles has all its neighbours as keys, so no link can be
missed.  For larger sets the chance that the hash order hides a link is below
1e-10, since the order does not depend on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package

from .components import components
from .tables import hash_bitmap, in_batches, may_contain, stored, texts_of
from .words import SPACED, Words, mix, ragged, sequences, signed, slices

SHINGLE = 5
PERCENT = 75
KEYS = 64
BLOCK_SETS = 1000  # of a block; two blocks at most meet in one task
BLOCK_SHINGLES = 1_000_000
SHARED_KEYS = 4  # keys that a set of more than 32 shingles must share with others to have a partner


class ShingleSets:
    """Distinct shingles of many texts, ascending by hash within each text."""

    def __init__(self, texts: pa.Array, shingle: int):
        words = Words(texts, SPACED)
        hashes, counts = words.hashes(), words.counts
        values, whole = sequences(hashes, words.first, shingle)
        owner = np.repeat(np.arange(len(counts)), counts)
        short = np.flatnonzero((counts > 0) & (counts < shingle))  # the whole text is its only shingle
        own = [sequences(hashes[a:a + n], np.array([0, n]), n)[0][0]
               for a, n in zip(words.first[short], counts[short])]
        values = np.concatenate([values[whole], np.array(own, np.uint64)])
        owner = np.concatenate([owner[whole], short])
        order = np.argsort(values)
        order = order[np.argsort(owner[order], kind="stable")]
        values, owner = values[order], owner[order]
        fresh = np.ones(len(values), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        self.values, owner = values[fresh], owner[fresh]
        self.sizes = np.bincount(owner, minlength=len(counts))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    def digests(self) -> np.ndarray:
        """One hash per set that equal sets have in common."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.values), dtype=np.uint64)])
        return mix(sums[self.ends] - sums[self.starts] + self.sizes.astype(np.uint64))

    def neighbours(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``most`` pairs of neighbours in each set, and their numbers."""
        counts = np.minimum(np.maximum(self.sizes - 1, 0), most)
        ends = np.cumsum(counts)
        at = np.repeat(self.starts - (ends - counts), counts) + np.arange(int(ends[-1]) if len(ends) else 0)
        return mix(self.values[at] * np.uint64(3) + mix(self.values[at + 1])) if len(at) else self.values[:0], counts


def _signatures(docs: DataFrame, shingle: int, keys: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ShingleSets(batch.column("text"), shingle)
            found, counts = sets.neighbours(keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets.sizes, pa.int64()), pa.array(signed(sets.digests())),
                 ragged(signed(found), counts, pa.int64())], ["doc_id", "size", "set", "keys"])

    return in_batches(texts_of(docs), run, "doc_id long, size long, set long, keys array<long>")


def _whole_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The shingles of every wanted set: set, shingles.  Texts of other documents are skipped."""
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_bitmap(wanted.select(F.xxhash64("doc_id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("place").to_numpy(zero_copy_only=False).view(np.uint64)
            for part in slices([batch.filter(pa.array(may_contain(bitmap.value, ids)))]):
                sets = ShingleSets(part.column("text"), shingle)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(sets.digests())), ragged(signed(sets.values), sets.sizes, pa.int64())],
                    ["set", "shingles"])

    found = in_batches(texts_of(docs).withColumn("place", F.xxhash64("doc_id")).select("place", "text"), run,
                       "set long, shingles array<long>")
    return found.join(wanted.select("set").distinct(), "set", "left_semi").dropDuplicates(["set"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets share at least ``percent`` of their union."""
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("_shared", shared)
            .where(F.col("_shared") * 100 >= (F.size("_a") + F.size("_b") - F.col("_shared")) * percent)
            .select("a", "b"))


def _left_over(kept: DataFrame, members: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of sets sharing a key or a group.

    A set that links into another component shares ``percent`` of its shingles
    with it.  Sets whose shingles do not occur that often in other components
    are left out before any pairs are formed, so a passage that many
    unrelated documents quote does not bring them together.  The rest is
    compared in blocks of bounded size.
    """
    placed = members.join(parts.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "size", "group", F.coalesce("component", "set").alias("component"))
    keyed = kept.select("key", "group").union(members.select(F.col("group").alias("key"), "group").distinct())
    spans = placed.groupBy("group").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    mixed = (keyed.join(spans, "group").groupBy("key").agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
             .where("_low <> _high").select("key"))
    keyed = stored(keyed.join(mixed, "key"))
    placed = stored(placed.join(keyed.select("group").distinct(), "group", "left_semi"))

    held = placed.join(sets, "set").select("set", "component", F.explode("shingles").alias("shingle"))
    crossing = (held.groupBy("shingle").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
                .where("_low <> _high").select("shingle"))
    shared = held.select("set", "shingle").join(crossing, "shingle").groupBy("set").agg(F.count("*").alias("_n"))
    found = stored(placed.join(shared, "set").where(F.col("_n") * 100 >= F.col("size") * percent).drop("_n"))
    holders = found.select("group", "set").join(keyed, "group").select("key", "set")
    hubs = holders.groupBy("key").agg(F.min("set").alias("b"))
    related = components(holders.join(hubs, "key").select(F.col("set").alias("a"), "b")).select(
        F.col("node").alias("set"), F.col("component").alias("cluster"))
    clustered = found.join(related, "set")
    parts_of = clustered.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    dealt = (clustered.join(parts_of, "cluster").withColumn("block", block)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
                     "set", "component").join(sets, "set"))

    def link(table: pa.Table) -> pa.Table:
        a, b = _block_links(table, percent)
        return pa.table({"a": a, "b": b})

    ship_package(kept.sparkSession)
    return dealt.groupBy("cluster", "low", "high").applyInArrow(link, "a long, b long")


def _block_links(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the sets of one block: each set with the first of those it reaches by links."""
    ids = table["set"].to_numpy()
    lists = table["shingles"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, column, holders = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = holders[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        holds = np.zeros((len(ids), 2048), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    shared = shared.astype(np.int64)
    linked = shared * 100 >= (sizes[:, None] + sizes[None, :] - shared) * percent
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        lowest = np.where(linked, label[None, :], len(ids)).min(axis=1)
        if (lowest == label).all():
            return ids[label != np.arange(len(ids))], ids[label[label != np.arange(len(ids))]]
        label = lowest


def link_near_copies(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, keys: int = KEYS) -> DataFrame:
    """Connect documents whose shingle sets share at least ``percent`` of their union.

    Returns one row per input row: doc_id, n_shingles (distinct), component_id
    (smallest doc_id reachable by links, its own included).

    Words are split at ASCII white space and compared without the case of A-Z.
    A text with fewer words than ``shingle`` is one shingle.  NULL, empty and
    blank texts have none and link with nothing.  Rows that share an id count
    as documents of their own; a NULL id never names a component unless the
    component holds nothing else.  The prefix keys are laid out for ``percent``
    of 75 or more.
    """
    if percent < PERCENT:
        raise ValueError(f"links below {PERCENT}% need other prefix keys")
    read = stored(_signatures(docs, shingle, keys))
    filled = read.where("size > 0").withColumn(
        "prefix", F.when(F.size("keys") > 0, F.xxhash64("keys")).otherwise(F.col("set")))
    groups = filled.groupBy("size", "prefix").agg(F.min("set").alias("group"), F.min_by("keys", "set").alias("keys"))
    posts = groups.select("group", "size", F.explode("keys").alias("key"))
    repeated = posts.groupBy("key").agg(F.count("*").alias("_holders")).where("_holders > 1")
    kept = posts.join(repeated, "key")
    enough = kept.groupBy("group", "size").agg(F.count("*").alias("_n"), F.sum("_holders").alias("weight")).where(
        F.col("_n") >= F.when(F.col("size") > keys // 2, SHARED_KEYS).otherwise(1)).select("group", "weight")
    kept = stored(kept.join(enough, "group").select("key", "group", "weight"))

    members = (filled.groupBy("size", "prefix", "set").agg(F.min("doc_id").alias("doc_id")))
    heads = members.groupBy("size", "prefix").agg(F.min("set").alias("group"), F.count("*").alias("_sets"))
    members = members.join(heads, ["size", "prefix"]).select("set", "doc_id", "size", "group", "_sets")
    members = stored(members.join(kept.select("group", F.lit(True).alias("_kept")).distinct(), "group", "left")
                                  .where("_kept or _sets > 1").drop("_kept"))
    sets = stored(_whole_sets(docs, members, shingle))

    # every set against its group's first set and the first sets of the groups that lead its keys;
    # the group with the most company leads, as the original does among its altered copies
    leaders = kept.groupBy("key").agg(F.max_by("group", F.struct("weight", "group")).alias("lead"))
    led = kept.join(leaders, "key").where("group <> lead").select("group", "lead").distinct()
    own = members.select(F.col("set").alias("a"), F.col("group").alias("b")).where("a <> b")
    first = members.join(led, "group").select(F.col("set").alias("a"), F.col("lead").alias("b"))
    links = stored(_linked(first.union(own).distinct(), sets, percent))
    parts = components(links)

    parts = components(links.union(_left_over(kept, members, parts, sets, percent)))

    # name each component by its smallest document
    named = filled.groupBy("set").agg(F.min("doc_id").alias("doc")).join(
        parts.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = named.join(smallest, "component").select("set", "component_id", F.lit(True).alias("_filled"))
    return (read.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("set")).alias("set"))
            .join(named, "set", "left")
            .select("doc_id", "n_shingles", F.when(F.col("_filled"), F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
