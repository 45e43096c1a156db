"""Paging through search results until the service reports no more.

Every search starts at page 1.  Each round requests the next page of every
unfinished search at once (one distributed fetch per round, never a loop
over rows), stores what came back, and keeps only the searches whose answer
says more results exist.  The loop ends when no search is left.

The fetch step is a function ``DataFrame -> DataFrame`` from requests
``(endpoint, query, page)`` to responses ``(endpoint, query, page,
response_id, status, body)``: :func:`stored_service` answers from stored
responses (a join), and :func:`client_service` calls an injected client.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import records
from tidewater.session import work_path
from tidewater.sources.tables import read_table, table_path

PAGING_BODY = T.StructType([
    T.StructField("page", T.LongType()), T.StructField("pageCount", T.LongType()),
    T.StructField("Items", T.ArrayType(T.StringType())),
    T.StructField("results", T.StructType([
        T.StructField("results_available", T.LongType()), T.StructField("results_returned", T.StringType()),
        T.StructField("results_start", T.LongType()), T.StructField("shop", T.ArrayType(T.StringType()))])),
])
REQUEST_KEY = ["endpoint", "query", "page"]


def stored_service(responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answer requests from the latest stored response of each page; an unstored page answers with NULL status."""
    answer = F.max_by(F.struct("response_id", "status", "body"), F.struct("requested_at", "response_id"))
    stored = responses.groupBy(*REQUEST_KEY).agg(answer.alias("_latest")).select(*REQUEST_KEY, "_latest.*")

    def fetch(requests: DataFrame) -> DataFrame:
        return requests.join(stored, REQUEST_KEY, "left")
    return fetch


def client_service(make_client: Callable, **runner) -> Callable[[DataFrame], DataFrame]:
    """Answer requests with ``client(endpoint, query, page) -> {response_id, status, body}``."""
    from tidewater.operators.batch import map_rows_with_client
    out = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("status", T.IntegerType()),
                        T.StructField("body", T.StringType())])

    def fetch(requests: DataFrame) -> DataFrame:
        return map_rows_with_client(requests, make_client, REQUEST_KEY, REQUEST_KEY, out, **runner).drop("error")
    return fetch


def paging_state(answers: DataFrame) -> DataFrame:
    """Adds ``n_results`` and ``has_more`` read from each answer's body."""
    doc = records.parse_object(F.col("body"), PAGING_BODY)
    items = F.col("_d.Items")
    shops = F.col("_d.results.shop")
    n = F.when(F.col("endpoint") == "item_search", F.size(items)).otherwise(F.size(shops))
    returned = F.col("_d.results.results_returned").try_cast("long")
    more_items = (F.col("_d.page") < F.col("_d.pageCount")) & (F.size(items) > 0)
    more_shops = ((F.col("_d.results.results_start") + returned - 1) < F.col("_d.results.results_available")) \
        & (F.size(shops) > 0)
    ok = (F.col("status") == 200) & records.json_problem(F.col("body"), F.col("_d")).isNull()
    more = F.when(~ok, F.lit(False)).when(F.col("endpoint") == "item_search", more_items).otherwise(more_shops)
    return answers.withColumn("_d", doc).select(
        *REQUEST_KEY, "response_id", "status", F.when(ok, n).cast("long").alias("n_results"),
        F.coalesce(more, F.lit(False)).alias("has_more")).drop("_d")


def page_searches(spark: SparkSession, searches: DataFrame, fetch: Callable[[DataFrame], DataFrame],
                  out: str) -> DataFrame:
    """Walk the pages of every (endpoint, query) search until none has more; one row per requested page."""
    frontier = searches.select("endpoint", "query").distinct().withColumn("page", F.lit(1))
    for round_no in count(1):
        answers = paging_state(fetch(frontier)).withColumn("round", F.lit(round_no))
        answers.write.mode("overwrite").parquet(f"{out}/round={round_no}")
        stored = spark.read.parquet(f"{out}/round={round_no}")
        frontier = stored.filter("has_more").select("endpoint", "query", (F.col("page") + 1).cast("int").alias("page"))
        if frontier.isEmpty():
            break
    pages = spark.read.parquet(out).filter(F.col("round") <= round_no)
    return pages.select(*REQUEST_KEY, "response_id", "status", "n_results", "has_more")


def search_result_paging(spark: SparkSession, base: str) -> DataFrame:
    """Page through every stored search, answering from the stored responses."""
    responses = read_table(spark, base, "api_responses")
    out = work_path(spark, "search_result_paging", table_path(base, "api_responses"))
    return page_searches(spark, responses, stored_service(responses), out)
