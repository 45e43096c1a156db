"""Social data: timelines, follow graph summaries, posting activity and hashtags.

Posts can be redelivered (exact copies share a post_id), follows can repeat
(re-follows), and a few accounts carry a large share of posts and followers,
so every job either de-duplicates by key or uses distinct aggregates, and the
timeline cuts each author to its latest posts before touching follow edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import utc_date
from tidewater.operators import records
from tidewater.operators.topk import top_k_per_group
from tidewater.session import work_path
from tidewater.sources.tables import SCHEMAS, read_table, table_path

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    T.StructField("urls", T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())]))),
])


def distinct_posts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    cols = list(dict.fromkeys(["post_id", *columns]))
    return read_table(spark, base, "posts").select(*cols).dropDuplicates(["post_id"])


def parsed_entities(posts: DataFrame) -> DataFrame:
    """Adds ``ent``: the parsed entities, NULL when missing or malformed."""
    parsed = records.parse_object(F.col("entities"), ENTITIES)
    return posts.withColumn("_p", parsed).withColumn(
        "ent", F.when(F.col("_p").isNotNull() & F.col(f"_p.{records.CORRUPT}").isNull(), F.col("_p"))
    ).drop("_p")


def social_home_timeline(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` latest posts by each user and the accounts the user follows."""
    users = read_table(spark, base, "social_users").select("user_id")
    posts = distinct_posts(spark, base, "author_id", "posted_at")
    order = [F.col("posted_at").desc(), F.col("post_id").desc()]
    # Only an author's own latest k posts can reach anyone's timeline.
    latest = top_k_per_group(posts, ["author_id"], order, k, "_ar", salt_from="post_id").drop("_ar")
    follows = read_table(spark, base, "follows").select("user_id", F.col("followed_id").alias("author_id"))
    edges = (follows.join(users, "user_id", "left_semi")
             .unionByName(users.select("user_id", F.col("user_id").alias("author_id")))
             .dropDuplicates(["user_id", "author_id"]))
    candidates = edges.join(latest, "author_id")
    ranked = top_k_per_group(candidates, ["user_id"], order, k, "rank", salt_from="author_id")
    return ranked.select("user_id", F.col("rank").cast("int"), "post_id", "author_id", "posted_at")


def first_followed_created(spark: SparkSession, base: str) -> DataFrame:
    """Each user's most recently followed account (ties: smaller id) and its creation time."""
    follows = read_table(spark, base, "follows")
    latest = follows.groupBy("user_id").agg(
        F.max_by(F.struct("followed_id", "followed_at"),
                 F.struct(F.col("followed_at"), (-F.col("followed_id")).alias("neg"))).alias("e"))
    users = read_table(spark, base, "social_users").select(F.col("user_id").alias("followed_id"),
                                                           "created_at")
    return (latest.select("user_id", "e.followed_id", "e.followed_at")
            .join(users, "followed_id", "left")
            .select("user_id", "followed_id", "followed_at", "created_at"))


def follower_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct followers per followed account, with the latest follow time."""
    follows = read_table(spark, base, "follows")
    return follows.groupBy("followed_id").agg(F.count_distinct("user_id").alias("n_followers"),
                                              F.max("followed_at").alias("last_followed_at"))


def author_daily_post_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per author per UTC day of posting, with first and last post times.

    Redelivered copies share a post_id, so a distinct count removes them
    inside the same aggregation.
    """
    posts = read_table(spark, base, "posts")
    return posts.groupBy("author_id", utc_date("posted_at").alias("day")).agg(
        F.count_distinct("post_id").alias("n_posts"), F.min("posted_at").alias("first_post_at"),
        F.max("posted_at").alias("last_post_at"))


def daily_posters_approx(spark: SparkSession, base: str, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct authors per UTC day, exact distinct posts.

    Authors are counted with mergeable HLL sketches (``hll_sketch_agg``): each
    task ships one small sketch per day instead of its author ids.  Small sets
    are kept exactly inside the sketch, and with ``lg_config_k=16`` the
    relative standard error for large days is about 0.4%.
    """
    posts = read_table(spark, base, "posts")
    return posts.groupBy(utc_date("posted_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_config_k)).alias("n_authors"),
        F.count_distinct("post_id").alias("n_posts"))


def trending_hashtags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` lower-cased hashtags per UTC day by distinct posts using them."""
    posts = parsed_entities(distinct_posts(spark, base, "posted_at", "entities"))
    tags = posts.select("post_id", utc_date("posted_at").alias("day"),
                        F.explode(F.col("ent.hashtags")).alias("h")) \
        .select("post_id", "day", F.lower(F.col("h.text")).alias("tag")).filter(F.col("tag").isNotNull())
    counts = tags.groupBy("day", "tag").agg(F.count_distinct("post_id").alias("n_posts"))
    # a busy day can hold millions of distinct tags: rank within salted slices first
    ranked = top_k_per_group(counts, ["day"], [F.col("n_posts").desc(), F.col("tag").asc()], k,
                             salt_from="tag")
    return ranked.select("day", F.col("rank").cast("int"), "tag", "n_posts")


def json_path(spark: SparkSession, base: str) -> DataFrame:
    """First hashtag, hashtag count and first expanded URL of each post's entities."""
    posts = parsed_entities(distinct_posts(spark, base, "entities"))
    tags = F.col("ent.hashtags")
    return posts.select(
        "post_id", F.get(tags, 0)["text"].alias("first_hashtag"),
        F.when(tags.isNotNull(), F.size(tags)).cast("int").alias("n_hashtags"),
        F.get(F.col("ent.urls"), 0)["expanded_url"].alias("first_url"))


DEFAULT_SCREEN_NAMES = ["ramaofficial1", "engiOFFICIAL2", " HAOofficial5", "ramaofficial1"]


def _case_variants() -> dict[str, str]:
    """Letters that fold to another letter than their lower case, such as the long s and the micro sign."""
    letters = map(chr, range(0x80, 0x10000))
    return {c: c.casefold() for c in letters if len(c.casefold()) == 1 and c.casefold() not in (c, c.lower())}


def key_filter(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Users whose screen name equals one of ``names`` by simple Unicode case folding (no trimming)."""
    names = DEFAULT_SCREEN_NAMES if names is None else names
    variants = _case_variants()
    folded = F.translate("screen_name", "".join(variants), "".join(variants.values()))
    wanted = {name.translate(str.maketrans(variants)) for name in names}
    # this collation folds each character by itself, unlike lower(), which looks at its neighbours
    return read_table(spark, base, "social_users").filter(F.collate(folded, "UTF8_LCASE").isin(sorted(wanted)))


JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str) -> None:
    """Newline-delimited JSON, UTF-8, ISO-8601 UTC timestamps with microseconds; NULL
    fields are written as JSON null so every record names every column."""
    (df.write.mode("overwrite").option("timestampFormat", JSON_TIME_FORMAT)
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", JSON_TIME_FORMAT) \
        .option("mode", "FAILFAST").json(path)


def json_sink(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every post as a JSON line (overwriting the folder) and read them back."""
    out = out or work_path(spark, "json_sink", table_path(base, "posts"))
    write_json_lines(read_table(spark, base, "posts"), out)
    return read_json_lines(spark, out, SCHEMAS["posts"])


# ---- reference SQL (DuckDB) ---------------------------------------------

SOCIAL_HOME_TIMELINE_SQL = """
WITH p AS (SELECT DISTINCT post_id, author_id, posted_at FROM posts),
e AS (SELECT DISTINCT f.user_id, f.followed_id AS author_id FROM follows f JOIN social_users u USING (user_id)
      UNION SELECT user_id, user_id FROM social_users),
c AS (SELECT e.user_id, p.post_id, p.author_id, p.posted_at,
             row_number() OVER (PARTITION BY e.user_id ORDER BY p.posted_at DESC, p.post_id DESC) AS rank
      FROM e JOIN p USING (author_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, post_id, author_id, posted_at FROM c WHERE rank <= 20"""

FIRST_FOLLOWED_CREATED_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY followed_at DESC, followed_id ASC) AS rn
           FROM follows)
SELECT r.user_id, r.followed_id, r.followed_at, u.created_at
FROM r LEFT JOIN social_users u ON u.user_id = r.followed_id WHERE rn = 1"""

FOLLOWER_COUNTS_SQL = """
SELECT followed_id, count(DISTINCT user_id) AS n_followers, max(followed_at) AS last_followed_at
FROM follows GROUP BY followed_id"""

AUTHOR_DAILY_POST_COUNTS_SQL = """
SELECT author_id, CAST(posted_at AS DATE) AS day, count(DISTINCT post_id) AS n_posts,
       min(posted_at) AS first_post_at, max(posted_at) AS last_post_at
FROM posts GROUP BY ALL"""

_ENTITY_OK = "entities IS NOT NULL AND json_valid(entities) AND json_type(entities) = 'OBJECT'"

TRENDING_HASHTAGS_SQL = f"""
WITH p AS (SELECT DISTINCT post_id, posted_at, entities FROM posts),
t AS (SELECT DISTINCT post_id, CAST(posted_at AS DATE) AS day, lower(json_extract_string(h, '$.text')) AS tag
      FROM (SELECT post_id, posted_at, unnest(json_extract(e, '$.hashtags[*]')) AS h
            FROM (SELECT post_id, posted_at, CASE WHEN {_ENTITY_OK} THEN entities END AS e FROM p))),
c AS (SELECT day, tag, count(*) AS n_posts FROM t WHERE tag IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, tag ASC) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, n_posts FROM r WHERE rank <= 10"""

JSON_PATH_SQL = f"""
WITH p AS (SELECT post_id, CASE WHEN {_ENTITY_OK} THEN entities END AS e
           FROM (SELECT DISTINCT post_id, entities FROM posts))
SELECT post_id, json_extract_string(e, '$.hashtags[0].text') AS first_hashtag,
       CAST(json_array_length(json_extract(e, '$.hashtags')) AS INTEGER) AS n_hashtags,
       json_extract_string(e, '$.urls[0].expanded_url') AS first_url
FROM p"""

KEY_FILTER_SQL = """
SELECT * FROM social_users WHERE lower(screen_name) IN ('ramaofficial1', 'engiofficial2', ' haoofficial5')"""

JSON_SINK_SQL = "SELECT * FROM posts"
