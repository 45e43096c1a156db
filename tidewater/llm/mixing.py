"""Mix documents of many sources to target weights by weighted fair queueing.

Every source queues its documents in a seeded shuffled order, again and again
up to a number of passes.  A document's virtual finish time is the number of
words its source has queued up to and including it, divided by the source's
target.  Serving documents in the order of these times keeps all sources at
the same share of their targets, so the queue is range-sorted by time and cut
where the total budget is used up.

Only DataFrame expressions run here.  Running totals are taken over slices of
the shuffled order, so a source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
PASSES = 3
SLICES = 4096
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources in code-point order, NULL last, take the weights in turn and share
    as many words as all documents hold.  No target passes ``passes`` times its
    source's size; what is cut off is shared out again by weight until no
    target is above its limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = per_source.select("source", "source_size",
                                F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("_w"),
                                (F.col("source_size") * passes).alias("_limit"))
    # sources reach their limits in the order of limit / weight; the first that does not settles the rest
    by_ratio = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum("_w").over(onward)
    levels = weighed.withColumn("_level", level).withColumn("_place", F.row_number().over(by_ratio))
    fits = F.col("_limit") >= F.col("_level") * F.col("_w")
    settled = F.min(F.when(fits, F.struct("_place", "_level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(
        F.col("_limit").cast("double"), settled["_level"] * F.col("_w")).alias("target"))


def _queued(sizes: DataFrame, targets: DataFrame, slices: int, seed: int) -> DataFrame:
    """Add the source's size and target, and ``_queued``: the words of the source
    up to and including the document, in shuffled order."""
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = sizes.withColumn("_order", order).withColumn("_slice", F.pmod(F.shiftright("_order", 20), F.lit(slices)))
    slice_order = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    named = targets.withColumnRenamed("source", "_source")
    offsets = (dealt.groupBy("source", "_slice").agg(F.sum("size").alias("_in_slice"))
               .withColumn("_offset", F.coalesce(F.sum("_in_slice").over(slice_order), F.lit(0)))
               .join(named, F.col("source").eqNullSafe(F.col("_source")))
               .select("_source", F.col("_slice").alias("_slice_of"), "_offset", "source_size", "target"))
    within = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (dealt.withColumn("_running", F.sum("size").over(within))
            .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_slice_of")))
            .withColumn("_queued", F.col("_running") + F.col("_offset"))
            .drop("_running", "_offset", "_source", "_slice_of", "_slice", "_order"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES,
                slices: int = SLICES, seed: int = SEED) -> DataFrame:
    """How much of each document the mix takes.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (its source's words in the mix), copies (0 to ``passes``) and taken
    (size times copies).  The same rows give the same mix on every run.

    NULL and empty texts have size 0 and no copies.  A NULL source is a source
    of its own.  Rows that repeat an id are mixed as documents of their own.
    An empty table gives an empty result; other columns are ignored.
    """
    sizes = docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size"))
    sizes = reliable_checkpoint(sizes)  # texts are read once
    timed = reliable_checkpoint(_queued(sizes, source_targets(sizes, weights, passes), slices, seed))
    served = F.col("target") > 0

    def finish(copy: Column) -> Column:
        return (F.col("source_size") * copy + F.col("_queued")) / F.nullif(F.col("target"), F.lit(0.0))

    turns = F.sequence(F.lit(0), F.lit(passes - 1))
    queue = (timed.where(served & (F.col("size") > 0))
             .select("doc_id", "size", F.posexplode(F.transform(turns, finish)).alias("_copy", "_finish"))
             .orderBy("_finish", "doc_id", "_copy").withColumn("_part", F.spark_partition_id()))
    last = _last_served(reliable_checkpoint(queue), timed.agg(F.sum("size")).first()[0])
    if last is None:
        copies = F.lit(0)
    else:
        # entries tie only between copies of one row or rows that share an id
        entry = F.struct(F.lit(last["_finish"]), F.lit(last["doc_id"]).cast("long"), F.lit(last["_copy"]))
        copies = F.size(F.filter(turns, lambda copy: F.struct(finish(copy), F.col("doc_id"), copy) <= entry))
    return (timed.withColumn("copies", F.when(served & (F.col("size") > 0), copies).otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def _last_served(queue: DataFrame, budget: int | None) -> Row | None:
    """The queue entry with which ``budget`` words are used up.

    ``queue`` is range-sorted and tagged with its partition.  Partition totals
    show in which partition the budget ends; only its rows are added up.
    """
    through = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per partition
    ending = (queue.groupBy("_part").agg(F.sum("size").alias("_words"))
              .withColumn("_before", F.sum("_words").over(through) - F.col("_words"))
              .where(F.col("_before") < F.lit(budget or 0)).orderBy(F.desc("_part")).first())
    if ending is None:
        return None
    within = Window.partitionBy("_part").orderBy("_finish", "doc_id", "_copy").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (queue.where(F.col("_part") == ending["_part"]).withColumn("_sum", F.sum("size").over(within))
            .where(F.col("_sum") - F.col("size") < budget - ending["_before"])
            .orderBy(F.desc("_finish"), F.desc("doc_id"), F.desc("_copy")).first())
