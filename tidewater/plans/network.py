"""Reply threads and the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import chain_ends, link_influence, two_step_counts
from tidewater.operators.topk import top_k_per_group
from tidewater.plans.social import distinct_posts
from tidewater.session import reliable_checkpoint
from tidewater.sources.tables import read_table


def reply_threads(spark: SparkSession, base: str) -> DataFrame:
    """Each post's thread: the post that began it, the replies in between and the thread's size.

    A post begins a thread if it answers nothing, itself, or a post that is not
    stored.  Posts whose chain of replies runs in a circle belong to no thread.
    """
    posts = distinct_posts(spark, base, "reply_to_post_id")
    replies = (posts.where("reply_to_post_id <> post_id").select(F.col("post_id").alias("node"), F.col("reply_to_post_id").alias("next"))
               .join(posts.select(F.col("post_id").alias("next")), "next", "left_semi"))
    chains = chain_ends(replies).withColumn("_reply", F.lit(True))
    placed = reliable_checkpoint(posts.join(chains, posts["post_id"] == chains["node"], "left").select(
        "post_id", F.when(F.col("_reply"), F.col("end")).otherwise(F.col("post_id")).alias("root_post_id"),
        F.when(F.col("_reply"), F.col("steps")).otherwise(0).cast("int").alias("depth")))
    sizes = placed.where("root_post_id is not null").groupBy("root_post_id").agg(F.count("*").alias("thread_size"))
    return placed.join(sizes, "root_post_id", "left").select("post_id", "root_post_id", "depth", "thread_size")


def follow_suggestions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts that most of the accounts a user follows follow too, and the user does not yet."""
    follows = reliable_checkpoint(read_table(spark, base, "follows").select(
        F.col("user_id").alias("source"), F.col("followed_id").alias("target")).distinct())
    new = two_step_counts(follows).where("not linked and source <> target")
    ranked = top_k_per_group(new, ["source"], [F.desc("n_between"), F.asc("target")], k, salt_from="target")
    return ranked.select(F.col("source").alias("user_id"), F.col("rank").cast("int").alias("rank"),
                         F.col("target").alias("suggested_id"), F.col("n_between").alias("n_common"))


def account_influence(spark: SparkSession, base: str, damping: float = 0.85) -> DataFrame:
    """How influential every account is: followers count by their own influence, shared among all they follow.

    The influences of all accounts add up to 1.  Following twice counts once,
    and following oneself doesn't count.
    """
    follows = read_table(spark, base, "follows").select(F.col("user_id").alias("source"), F.col("followed_id").alias("target"))
    return link_influence(follows, damping).select(F.col("node").alias("account_id"), "influence")


# ---- reference SQL (DuckDB) ---------------------------------------------

REPLY_THREADS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT post_id, reply_to_post_id FROM posts),
up AS (SELECT p.post_id, q.post_id AS parent FROM p LEFT JOIN p q ON q.post_id = p.reply_to_post_id AND q.post_id <> p.post_id),
t AS (SELECT post_id, post_id AS root_post_id, 0 AS depth FROM up WHERE parent IS NULL
      UNION ALL SELECT up.post_id, t.root_post_id, t.depth + 1 FROM t JOIN up ON up.parent = t.post_id)
SELECT p.post_id, root_post_id, depth,
       CASE WHEN root_post_id IS NOT NULL THEN count(*) OVER (PARTITION BY root_post_id) END AS thread_size
FROM p LEFT JOIN t USING (post_id)"""

FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT user_id, followed_id FROM follows),
c AS (SELECT a.user_id, b.followed_id AS suggested_id, count(*) AS n_common
      FROM f a JOIN f b ON b.user_id = a.followed_id
      WHERE b.followed_id <> a.user_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, suggested_id) AS rank
      FROM c ANTI JOIN f ON f.user_id = c.user_id AND f.followed_id = c.suggested_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, suggested_id, n_common FROM r WHERE rank <= 10"""
