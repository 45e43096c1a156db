"""Item-search responses: ingest, summaries, search, ordering and the catalog.

The ingest is the shared first step of every item job: keep item_search rows,
collapse repeated copies of a response, parse the body once with a narrow
schema and explode ``Items`` into one typed row per element.  Unusable
responses never raise; they land in a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import records
from tidewater.operators.ordering import number_rows
from tidewater.operators.stats import describe_columns, approx_quantiles
from tidewater.session import work_path
from tidewater.sources.landing import append_missing, replace_table
from tidewater.sources.tables import read_table, table_path

# Field of each Item object, in output order, with its column type.
ITEM_FIELDS: list[tuple[str, T.DataType]] = [
    ("itemCode", T.StringType()), ("itemName", T.StringType()), ("itemPrice", T.LongType()),
    ("itemUrl", T.StringType()), ("availability", T.IntegerType()), ("catchcopy", T.StringType()),
    ("itemCaption", T.StringType()), ("reviewAverage", T.DoubleType()),
    ("reviewCount", T.LongType()), ("shopCode", T.StringType()), ("shopName", T.StringType()),
    ("shopUrl", T.StringType()),
]
ITEM_COLUMNS = ["response_id", "position"] + [records.snake_case(n) for n, _ in ITEM_FIELDS]

# Every field is read as text and cast on its own, so one odd number never spoils its response.
_ITEM = T.StructType([T.StructField(n, T.StringType()) for n, _ in ITEM_FIELDS])
ITEM_BODY = T.StructType([
    T.StructField("hits", T.StringType()),
    T.StructField("Items", T.ArrayType(T.StructType([T.StructField("Item", _ITEM)]))),
])


def parsed_item_responses(responses: DataFrame) -> DataFrame:
    """Distinct item_search responses with ``doc`` (parsed body) and ``problem``."""
    item = (responses.filter(F.col("endpoint") == "item_search")
            .dropDuplicates(["response_id"]))
    return (item.withColumn("doc", records.parse_object(F.col("body"), ITEM_BODY))
            .withColumn("problem", records.response_problem(F.col("status"), F.col("body"),
                                                            F.col("doc"))))


def usable_item_responses(responses: DataFrame) -> DataFrame:
    return parsed_item_responses(responses).filter(F.col("problem").isNull())


def item_rows(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per element of ``body.Items`` of every usable response.

    ``keep`` names response columns (e.g. ``query``, ``requested_at``) carried
    onto each item row.
    """
    return items_from_parsed(parsed_item_responses(responses), keep)


def item_fields(item: Column) -> list[Column]:
    """The typed columns of an Item object."""
    return [records.number(item[name], kind).alias(records.snake_case(name)) for name, kind in ITEM_FIELDS]


def items_from_parsed(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Item rows from :func:`parsed_item_responses` output (usable responses only)."""
    usable = parsed.filter(F.col("problem").isNull()).select("response_id", *keep, "doc")
    exploded = records.explode_elements(usable, F.col("doc.Items"), "position", "element")
    return exploded.select("response_id", F.col("position").cast("int").alias("position"),
                           *item_fields(F.col("element.Item")), *keep)


def quarantine(responses: DataFrame) -> DataFrame:
    """Unusable item responses with the reason each was set aside."""
    return (parsed_item_responses(responses).filter(F.col("problem").isNotNull())
            .select("response_id", "requested_at", "status", F.col("problem").alias("reason")))


def item_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Item-search responses set aside by the ingest, one per response, with the reason."""
    return quarantine(read_table(spark, base, "api_responses"))


def load_items(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return item_rows(read_table(spark, base, "api_responses"), keep)


def product_search_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the item table and its quarantine, replacing earlier output; return the items.

    Both outputs are written with ``overwrite`` into one stable folder per
    input, so a rerun replaces rather than duplicates.
    """
    from pyspark import StorageLevel
    responses = read_table(spark, base, "api_responses")
    out = out or work_path(spark, "product_search_ingest", table_path(base, "api_responses"))
    # Parse once (narrow schema: the raw body is dropped) and feed both outputs from it.
    parsed = parsed_item_responses(responses).select("response_id", "requested_at", "status", "problem", "doc") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        items_from_parsed(parsed).write.mode("overwrite").parquet(f"{out}/items")
        parsed.filter(F.col("problem").isNotNull()) \
            .select("response_id", "requested_at", "status", F.col("problem").alias("reason")) \
            .write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/items").select(*ITEM_COLUMNS)


NUMERIC_ITEM_COLUMNS = ["item_price", "availability", "review_average", "review_count"]


def product_price_summary(spark: SparkSession, base: str) -> DataFrame:
    """Describe the numeric item columns over all item rows (before any review filter)."""
    return describe_columns(load_items(spark, base), NUMERIC_ITEM_COLUMNS)


def popular_products(spark: SparkSession, base: str, min_reviews: int = 20) -> DataFrame:
    """Items with a review count strictly above ``min_reviews``."""
    return load_items(spark, base).filter(F.col("review_count") > min_reviews).select(*ITEM_COLUMNS)


def search_items(items: DataFrame, keyword: str, min_price: int | None = None,
                 max_price: int | None = None, shops: list[str] | None = None,
                 count: int | None = None) -> DataFrame:
    """Literal, case-sensitive keyword search over name and caption, with optional
    inclusive price bounds, a shop list and a result cap, ranked in source order."""
    if not keyword:
        raise ValueError("keyword must be non-empty")
    kw = F.lit(keyword)
    cond = (F.coalesce(F.contains(F.col("item_name"), kw), F.lit(False))
            | F.coalesce(F.contains(F.col("item_caption"), kw), F.lit(False)))
    if min_price is not None:
        cond &= F.col("item_price").isNotNull() & (F.col("item_price") >= min_price)
    if max_price is not None:
        cond &= F.col("item_price").isNotNull() & (F.col("item_price") <= max_price)
    if shops is not None:
        cond &= F.col("shop_code").isin(list(shops))
    hits = items.filter(cond)
    order = [F.col("response_id").asc(), F.col("position").asc()]
    if count is not None:
        # Sort + limit plans as a bounded top-k: each task keeps at most `count` rows.
        hits = hits.orderBy(*order).limit(count)
    ranked = number_rows(hits, order, "rank", start=1)
    return ranked.select("rank", "response_id", "position", "item_code", "item_name",
                         "item_price", "shop_code")


def keyword_search(spark: SparkSession, base: str, keyword: str = "towel",
                   min_price: int | None = 10000, max_price: int | None = None,
                   shops: list[str] | None = None, count: int | None = None) -> DataFrame:
    return search_items(load_items(spark, base), keyword, min_price, max_price, shops, count)


def sort_by_price(spark: SparkSession, base: str) -> DataFrame:
    """All items by price ascending, missing prices last, ties by source order."""
    items = load_items(spark, base).select("response_id", "position", "item_code", "item_price")
    order = [F.col("item_price").asc_nulls_last(), F.col("response_id").asc(),
             F.col("position").asc()]
    ranked = number_rows(items, order, "sort_rank", start=1)
    return ranked.select("sort_rank", "response_id", "position", "item_code", "item_price")


def head(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The first ``n`` items in source order (response_id, then position)."""
    items = load_items(spark, base)
    order = [F.col("response_id").asc(), F.col("position").asc()]
    first = items.orderBy(*order).limit(n)
    w = Window.orderBy(*order)  # at most n rows reach this single-partition window
    return first.select(F.row_number().over(w).cast("long").alias("rank"), "response_id",
                        "position", "item_code", "item_name", "item_price")


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """Items returned by each usable item response, with the reported hit count."""
    usable = usable_item_responses(read_table(spark, base, "api_responses"))
    n_items = F.when(F.col("doc.Items").isNull(), F.lit(0)).otherwise(F.size(F.col("doc.Items")))
    return usable.select("response_id", n_items.cast("long").alias("n_items"),
                         records.number(F.col("doc.hits"), T.LongType()).alias("hits"))


def unwrap_items(spark: SparkSession, base: str) -> DataFrame:
    """Each usable item response's Items with the one-key Item wrapper removed,
    reduced to the item codes in array order."""
    usable = usable_item_responses(read_table(spark, base, "api_responses"))
    items = F.coalesce(F.col("doc.Items"), F.array().cast(ITEM_BODY["Items"].dataType))
    codes = F.transform(items, lambda e: e["Item"]["itemCode"])
    return usable.select("response_id", F.size(items).cast("int").alias("n_items"),
                         codes.alias("item_codes"))


def item_price_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of item price per search keyword, with exact counts."""
    items = load_items(spark, base, keep=("query",)).filter(F.col("item_price").isNotNull())
    return approx_quantiles(items.withColumnRenamed("query", "keyword"), "keyword", "item_price",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def shop_item_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per shop: item rows, distinct items, mean price and largest review count."""
    items = load_items(spark, base).filter(F.col("shop_code").isNotNull())
    return items.groupBy("shop_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("item_code").alias("n_items"),
        F.avg("item_price").alias("avg_price"),
        F.max("review_count").alias("max_review_count"))


def price_changes(observations: DataFrame) -> DataFrame:
    """Rows (item_code, requested_at, response_id, previous_price, item_price) where an
    item's price differs from its previous observation (NULL-safe).

    Observations are ordered by (requested_at, response_id).  The previous
    observation is found inside hourly buckets with a window, and the first
    row of each bucket takes the last price of the item's preceding bucket
    (from a per-bucket ``max_by`` and a window over buckets), so an item seen
    in a large share of all responses is never one window partition.
    """
    from pyspark.sql import Window

    obs = observations.withColumn("_b", F.date_trunc("hour", F.col("requested_at")))
    order = [F.col("requested_at"), F.col("response_id")]
    inner = Window.partitionBy("item_code", "_b").orderBy(*order)
    obs = obs.withColumns({"_prev": F.lag("item_price").over(inner), "_n": F.row_number().over(inner)})
    last = observations.groupBy("item_code", F.date_trunc("hour", F.col("requested_at")).alias("_b")).agg(
        F.max_by("item_price", F.struct(*order)).alias("_last"))
    across = Window.partitionBy("item_code").orderBy("_b")
    carried = last.withColumn("_carry", F.lag("_last").over(across)) \
        .withColumn("_has_prev", F.row_number().over(across) > 1).drop("_last")
    joined = obs.join(carried, ["item_code", "_b"])
    previous = F.when(F.col("_n") > 1, F.col("_prev")).otherwise(F.col("_carry"))
    has_previous = (F.col("_n") > 1) | F.col("_has_prev")
    changed = joined.filter(has_previous & ~F.col("item_price").eqNullSafe(previous))
    return changed.select("item_code", "requested_at", "response_id", previous.alias("previous_price"),
                          "item_price")


def item_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of an item's price between consecutive responses that list it.

    An item listed twice in one response is observed once, at its first position.
    """
    items = load_items(spark, base, keep=("requested_at",)).filter(F.col("item_code").isNotNull())
    first = items.groupBy("item_code", "response_id").agg(
        F.min_by(F.struct("item_price", "requested_at"), "position").alias("o"))
    observations = first.select("item_code", "response_id", "o.requested_at", "o.item_price")
    return price_changes(observations)


CATALOG_COLUMNS = ["item_code", "item_name", "item_price", "review_average", "review_count",
                   "shop_code", "first_seen", "last_seen", "n_seen"]


def catalog_from_items(items: DataFrame) -> DataFrame:
    """One latest row per item code; ``items`` needs ``requested_at``.

    The latest row is picked with ``max_by`` over a struct ordering key, an
    aggregate with map-side partial combine, so a hot item code never gathers
    its rows in one task.
    """
    rows = items.filter(F.col("item_code").isNotNull())
    key = F.struct(F.col("requested_at"), F.col("response_id"), (-F.col("position")).alias("neg_pos"))
    payload = F.struct("item_name", "item_price", "review_average", "review_count", "shop_code")
    agg = rows.groupBy("item_code").agg(
        F.max_by(payload, key).alias("latest"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_seen"))
    return agg.select("item_code", "latest.*", "first_seen", "last_seen", "n_seen")


def product_catalog_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the ingested items into the item store and rebuild the catalog table.

    The store is keyed by (response_id, position): merging a replayed response
    adds nothing, so rerunning is idempotent, and because the catalog row is
    chosen by the latest ``requested_at`` a late response never replaces a
    newer one.
    """
    out = out or work_path(spark, "product_catalog", table_path(base, "api_responses"))
    incoming = load_items(spark, base, keep=("requested_at",))
    append_missing(incoming, f"{out}/items", ["response_id", "position"])
    return replace_table(catalog_from_items(spark.read.parquet(f"{out}/items")), f"{out}/catalog").select(*CATALOG_COLUMNS)


# Reference SQL (DuckDB) stating what the item jobs return.  ``ITEM_ROWS_SQL``
# is the shared set of CTEs yielding one row per Items element.
ITEM_ROWS_SQL = """
resp AS (
  SELECT response_id, min(query) AS query, min(requested_at) AS requested_at, min(body) AS body
  FROM api_responses
  WHERE endpoint = 'item_search' AND status = 200
  GROUP BY response_id),
usable AS (
  SELECT * FROM resp
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
arr AS (
  SELECT response_id, query, requested_at, body, json_extract(body, '$.Items') AS items FROM usable
  WHERE json_type(json_extract(body, '$.Items')) = 'ARRAY'),
pos AS (
  SELECT response_id, query, requested_at, items,
         unnest(range(json_array_length(items)::BIGINT)) AS position
  FROM arr),
item_rows AS (
  SELECT response_id, CAST(position AS INTEGER) AS position,
    json_extract_string(items, '$[' || position || '].Item.itemCode') AS item_code,
    json_extract_string(items, '$[' || position || '].Item.itemName') AS item_name,
    CAST(json_extract_string(items, '$[' || position || '].Item.itemPrice') AS BIGINT) AS item_price,
    json_extract_string(items, '$[' || position || '].Item.itemUrl') AS item_url,
    CAST(json_extract_string(items, '$[' || position || '].Item.availability') AS INTEGER) AS availability,
    json_extract_string(items, '$[' || position || '].Item.catchcopy') AS catchcopy,
    json_extract_string(items, '$[' || position || '].Item.itemCaption') AS item_caption,
    CAST(json_extract_string(items, '$[' || position || '].Item.reviewAverage') AS DOUBLE) AS review_average,
    CAST(json_extract_string(items, '$[' || position || '].Item.reviewCount') AS BIGINT) AS review_count,
    json_extract_string(items, '$[' || position || '].Item.shopCode') AS shop_code,
    json_extract_string(items, '$[' || position || '].Item.shopName') AS shop_name,
    json_extract_string(items, '$[' || position || '].Item.shopUrl') AS shop_url,
    query, requested_at
  FROM pos)
"""

_ITEM_SELECT = ", ".join(ITEM_COLUMNS)

PRODUCT_SEARCH_INGEST_SQL = f"WITH {ITEM_ROWS_SQL} SELECT {_ITEM_SELECT} FROM item_rows"

POPULAR_PRODUCTS_SQL = (f"WITH {ITEM_ROWS_SQL} SELECT {_ITEM_SELECT} FROM item_rows "
                        "WHERE review_count > 20")

PRODUCT_PRICE_SUMMARY_SQL = f"WITH {ITEM_ROWS_SQL}, long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM item_rows"
    for c in NUMERIC_ITEM_COLUMNS) + """)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long GROUP BY column_name"""

KEYWORD_SEARCH_SQL = f"""WITH {ITEM_ROWS_SQL}
SELECT row_number() OVER (ORDER BY response_id, position) AS rank, response_id, position,
       item_code, item_name, item_price, shop_code
FROM item_rows
WHERE (coalesce(contains(item_name, 'towel'), false) OR coalesce(contains(item_caption, 'towel'), false))
  AND item_price IS NOT NULL AND item_price >= 10000
ORDER BY response_id, position"""

SORT_BY_PRICE_SQL = f"""WITH {ITEM_ROWS_SQL}
SELECT row_number() OVER (ORDER BY item_price ASC NULLS LAST, response_id, position) AS sort_rank,
       response_id, position, item_code, item_price
FROM item_rows"""

HEAD_SQL = f"""WITH {ITEM_ROWS_SQL}
SELECT row_number() OVER (ORDER BY response_id, position) AS rank, response_id, position,
       item_code, item_name, item_price
FROM item_rows ORDER BY response_id, position LIMIT 3"""

ROW_COUNT_SQL = f"""WITH {ITEM_ROWS_SQL}
SELECT response_id,
       CAST(coalesce(json_array_length(json_extract(body, '$.Items')), 0) AS BIGINT) AS n_items,
       CAST(json_extract_string(body, '$.hits') AS BIGINT) AS hits
FROM usable"""

UNWRAP_ITEMS_SQL = f"""WITH {ITEM_ROWS_SQL}
SELECT response_id,
       CAST(coalesce(json_array_length(json_extract(body, '$.Items')), 0) AS INTEGER) AS n_items,
       coalesce(list_transform(json_extract(body, '$.Items[*]'),
                               lambda x: json_extract_string(x, '$.Item.itemCode')), []) AS item_codes
FROM usable"""

SHOP_ITEM_ROLLUP_SQL = f"""WITH {ITEM_ROWS_SQL}
SELECT shop_code, count(*) AS n_rows, count(DISTINCT item_code) AS n_items,
       avg(item_price) AS avg_price, max(review_count) AS max_review_count
FROM item_rows WHERE shop_code IS NOT NULL GROUP BY shop_code"""

PRODUCT_CATALOG_UPSERT_SQL = f"""WITH {ITEM_ROWS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_code
                               ORDER BY requested_at DESC, response_id DESC, position ASC) AS rn,
         min(requested_at) OVER (PARTITION BY item_code) AS first_seen,
         max(requested_at) OVER (PARTITION BY item_code) AS last_seen,
         count(*) OVER (PARTITION BY item_code) AS n_seen
  FROM item_rows WHERE item_code IS NOT NULL)
SELECT item_code, item_name, item_price, review_average, review_count, shop_code,
       first_seen, last_seen, n_seen
FROM ranked WHERE rn = 1"""

ITEM_PRICE_CHANGES_SQL = f"""WITH {ITEM_ROWS_SQL},
o AS (SELECT item_code, response_id, requested_at, item_price FROM (
        SELECT *, row_number() OVER (PARTITION BY item_code, response_id ORDER BY position) AS rn
        FROM item_rows WHERE item_code IS NOT NULL) WHERE rn = 1),
w AS (SELECT *, lag(item_price) OVER (PARTITION BY item_code ORDER BY requested_at, response_id) AS previous_price,
             row_number() OVER (PARTITION BY item_code ORDER BY requested_at, response_id) AS n FROM o)
SELECT item_code, requested_at, response_id, previous_price, item_price FROM w
WHERE n > 1 AND item_price IS DISTINCT FROM previous_price"""
