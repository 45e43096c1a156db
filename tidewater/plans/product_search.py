"""From searches to an item table: fetch all result pages, keep items and failures."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import records
from tidewater.operators.batch import map_rows_with_client
from tidewater.plans.items import ITEM_BODY, item_fields

ANSWER_BODY = T.StructType([T.StructField("pageCount", T.LongType()), *ITEM_BODY])
REQUEST = ["search_id", "query", "page"]


def search_client(make_client: Callable[[], Callable], **runner) -> Callable[[DataFrame], DataFrame]:
    """A fetch step that calls ``client(query, page) -> (status, body)`` for every request.

    Answers other than 200 are tried again like errors; ``runner`` holds the
    options of ``map_rows_with_client``.
    """
    def make() -> Callable:
        client = make_client()

        def call(query, page):
            status, body = client(query, int(page))
            if status != 200:
                raise RuntimeError(f"status {status}")
            return {"status": status, "body": body}
        return call

    answer = T.StructType([T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())])
    return lambda requests: map_rows_with_client(requests, make, ["query", "page"], REQUEST, answer, **runner)


def _walked(answers: DataFrame) -> DataFrame:
    """Answers up to the page where the search ends, with ``known``, the page count as last reported."""
    by_page = Window.partitionBy("search_id").orderBy("page")
    known = answers.withColumn("known", F.coalesce(F.last("page_count", ignorenulls=True).over(by_page), F.lit(0)))
    ended = F.max(F.col("known") <= F.col("page")).over(by_page.rowsBetween(Window.unboundedPreceding, -1))
    return known.withColumn("_ended", F.coalesce(ended, F.lit(False))).where("not _ended").drop("_ended")


def fetch_products(searches: DataFrame, fetch: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Fetch the result pages of all ``searches`` (search_id, query) and return their items.

    ``fetch`` answers requests (search_id, query, page) with status, body and,
    if it has one, error.  A search goes on while the page count last reported
    exceeds the page; a page that fails is recorded and passed over.  The first
    answer tells how many pages there are, so all others are requested at once,
    and further rounds are needed only if the count grows meanwhile.

    Writes ``items`` and ``failures`` (search_id, page, reason) below ``out``,
    replacing those of an earlier run.
    """
    spark = searches.sparkSession
    requests = searches.select("search_id", "query").dropDuplicates(["search_id"]).withColumn("page", F.lit(1))
    for number in count(1):
        answers = fetch(requests)
        doc = records.parse_object(F.col("body"), ANSWER_BODY)
        problem = records.response_problem(F.col("status"), F.col("body"), F.col("_doc"))
        if "error" in answers.columns:
            problem = F.coalesce("error", problem)
        answers.withColumn("_doc", doc).select(
            *REQUEST, problem.alias("reason"), F.when(problem.isNull(), F.col("_doc.pageCount")).alias("page_count"),
            F.when(problem.isNull(), F.col("_doc.Items")).alias("items")).write.mode("overwrite").parquet(f"{out}/answers/round={number}")
        walked = _walked(spark.read.parquet(f"{out}/answers").where(F.col("round") <= number))
        last = walked.groupBy("search_id", "query").agg(F.max("page").alias("_last"), F.max_by("known", "page").alias("_known"))
        requests = last.where("_known > _last").select(
            "search_id", "query", F.explode(F.sequence(F.col("_last") + 1, F.col("_known").cast("int"))).alias("page"))
        if requests.isEmpty():
            break
    walked.where("reason is not null").select("search_id", "page", "reason").write.mode("overwrite").parquet(f"{out}/failures")
    elements = records.explode_elements(walked.select("search_id", "page", "items"), F.col("items"))
    elements.select("search_id", "page", F.col("position").cast("int").alias("position"),
                    *item_fields(F.col("element.Item"))).write.mode("overwrite").parquet(f"{out}/items")
    return spark.read.parquet(f"{out}/items")
