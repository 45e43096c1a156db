"""Fetching a table of URLs through an injected HTTP client.

Responses are stored before anything parses them, so a rerun only fetches what
is not stored yet.  The URLs of a host are split over several tasks, and each
task paces its calls, which together bounds the request rate the host sees.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.batch import call_with_retries
from tidewater.session import ship_package

RESPONSE_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
                                T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])


STORED = "url string, request string, status int, body string, error string, fetched_at timestamp"
LANES = 8


def request_url(url: str, params: dict | None) -> Column:
    """The address to call: the column ``url`` with ``params`` as its last query parameters."""
    if not params:
        return F.col(url)
    return F.concat(url, F.when(F.contains(F.col(url), F.lit("?")), "&").otherwise("?"), F.lit(urllib.parse.urlencode(params)))


def fetch(urls: DataFrame, make_client: Callable[[], Callable], params: dict | None = None,
          timeout: float = 10.0, retries: int = 2, backoff: float = 0.5,
          per_host_per_second: float | None = None, lanes: int = LANES) -> DataFrame:
    """One (url, status, body, error) row per distinct URL of ``urls.url``.

    ``make_client()`` returns ``client(url, timeout) -> (status, body)``.  Non-200
    answers are rows too; an exception after all retries gives NULL status and
    body and an error message.  At most ``lanes`` tasks call a host at a time,
    each at its share of ``per_host_per_second``.
    """
    import time

    import pandas as pd

    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (urls.select("url").filter(F.col("url").isNotNull()).distinct()
             .withColumns({"_request": request_url("url", params), "_host": F.parse_url(F.col("url"), F.lit("HOST")),
                           "_lane": F.pmod(F.xxhash64("url"), F.lit(lanes))})
             .repartition(tasks, "_host", "_lane"))

    def run(batches):
        client = make_client()
        due: dict[str, float] = {}
        gap = lanes / per_host_per_second if per_host_per_second else 0.0
        for pdf in batches:
            rows = []
            for url, request, host in zip(pdf["url"], pdf["_request"], pdf["_host"]):
                if gap:
                    time.sleep(max(0.0, due.get(host, 0.0) - time.monotonic()))
                    due[host] = time.monotonic() + gap
                answer, error = call_with_retries(client, (request, timeout), retries, backoff)
                status, body = (answer if error is None else (None, None))
                rows.append((url, None if status is None else int(status), body, error))
            yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())

    ship_package(urls.sparkSession)
    return dealt.mapInPandas(run, RESPONSE_SCHEMA)


def fetch_into_store(spark: SparkSession, urls: DataFrame, store: str, make_client: Callable,
                     params: dict | None = None, **options) -> DataFrame:
    """Fetch what ``store`` has no answer for, add it there, and return the answers for ``urls``.

    ``store`` is a Parquet table that only grows.  Answers are found by the full
    address, parameters included; failures are tried again on the next run.
    ``options`` are those of ``fetch``.
    """
    wanted = urls.select("url").filter(F.col("url").isNotNull()).distinct().withColumn("request", request_url("url", params))
    spark.createDataFrame([], STORED).write.mode("append").parquet(store)  # so that a first run finds a table
    answered = spark.read.schema(STORED).parquet(store).where("error is null").select("request")
    fetched = fetch(wanted.join(answered, "request", "left_anti"), make_client, params, **options)
    (fetched.select("url", request_url("url", params).alias("request"), "status", "body", "error",
                    F.current_timestamp().alias("fetched_at")).write.mode("append").parquet(store))
    latest = spark.read.schema(STORED).parquet(store).groupBy("request").agg(
        F.max_by(F.struct("status", "body", "error"), F.struct(F.col("error").isNull(), "fetched_at")).alias("answer"))
    return wanted.join(latest, "request").select("url", "answer.*")
