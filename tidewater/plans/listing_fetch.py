"""From page addresses to the dated room history in one job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.listings import EXTRACTED_FIELDS, rooms_of_page
from tidewater.session import ship_package, spread
from tidewater.sources.tables import ROOM_COLUMNS

_ROOM_FIELDS = ["room_pos", *EXTRACTED_FIELDS]
ANSWERS = T.StructType([T.StructField("url", T.StringType()), T.StructField("room_pos", T.IntegerType()),
                        *[T.StructField(c, T.StringType()) for c in EXTRACTED_FIELDS],
                        T.StructField("problem", T.StringType()), T.StructField("day", T.DateType())])


def _rooms(answers: DataFrame) -> DataFrame:
    """Answers (url, day, status, html, error) as rows of ``ANSWERS``: rooms, or what is wrong with the page.

    A good page without rooms gives one row with neither, so that every answer leaves a trace.
    """
    import pandas as pd

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url, day, status, html, error in batch.itertuples(index=False, name=None):
                problem = error or ("no answer" if pd.isna(status) else f"status {status:.0f}" if status != 200
                                    else "no page" if html is None else None)
                rooms = []
                if problem is None:
                    try:
                        rooms = rooms_of_page(html)
                    except Exception as exc:  # one bad page must not stop the others
                        problem = f"{type(exc).__name__}: {exc}"
                rows += [(url, *[r[c] for c in _ROOM_FIELDS], None, day) for r in rooms] or [
                    (url, *[None] * len(_ROOM_FIELDS), problem, day)]
            frame = pd.DataFrame(rows, columns=ANSWERS.fieldNames())
            yield frame.astype({"room_pos": "Int32"})

    ship_package(answers.sparkSession)
    return spread(answers.select("url", "day", "status", "html", "error")).mapInPandas(read, ANSWERS)


def fetch_listings(requests: DataFrame, fetch: Callable[[DataFrame], DataFrame], history: str) -> DataFrame:
    """Fetch listing pages and add their rooms to the history, one partition a day.

    ``requests`` has a row per page to fetch (url, day); repeated ones count once.
    ``fetch`` answers them with status, html and error.  Days that the history
    already holds are neither fetched nor added again: every answer is stored
    with its day, rooms and failures alike, in the same write.  Returns the rooms
    of all days; see :func:`listing_failures` for the rest.
    """
    spark = requests.sparkSession
    spark.createDataFrame([], ANSWERS).write.mode("append").parquet(history)  # so that a first run finds a table
    stored = spark.read.schema(ANSWERS).parquet(history)
    new = requests.select("url", "day").distinct().join(stored.select("day").distinct(), "day", "left_anti")
    (_rooms(fetch(new)).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(history))
    updated_on = F.date_format("day", "yyyy/MM/dd").alias("updated_on")
    rooms = spark.read.schema(ANSWERS).parquet(history).where("room_pos is not null")
    return rooms.select("url", updated_on, "room_pos", *[c for c in ROOM_COLUMNS if c in EXTRACTED_FIELDS],
                        F.lit(False).alias("favourite"))


def listing_failures(spark, history: str) -> DataFrame:
    """Requests that failed and pages that could not be read, with the reason."""
    return spark.read.schema(ANSWERS).parquet(history).where("problem is not null").select("url", "day", "problem")
