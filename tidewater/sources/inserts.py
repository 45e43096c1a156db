"""Inserting records into an external system, with an outcome for each record."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package, spread

BATCH_SIZE = 10_000


def insert_records(records: DataFrame, key: str, make_writer: Callable[[], Callable], store: str,
                   batch_size: int = BATCH_SIZE) -> DataFrame:
    """Send ``records`` in batches and return them with ``inserted`` and ``error``.

    ``make_writer()`` returns ``writer(list of dicts) -> list of errors``, with None
    for each accepted record.  If the call itself fails, its whole batch failed;
    the other batches are still sent.

    ``store`` is a Parquet table of outcomes by ``key`` that only grows.  Records
    accepted in an earlier run are not sent again, refused ones are.  Each task's
    outcomes are stored as it ends.  A task lost before that sends its batches
    again, so the system should tell a repeated ``key`` from a new one.
    """
    import pandas as pd

    spark = records.sparkSession
    kind = records.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, inserted boolean, error string, run long"
    spark.createDataFrame([], schema).write.mode("append").parquet(store)  # so that a first run finds a table
    outcomes = spark.read.schema(schema).parquet(store)
    number, columns = time.time_ns(), records.columns

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, waiting = make_writer(), []

        def flush() -> pd.DataFrame:
            try:
                errors = list(writer([dict(zip(columns, record)) for record in waiting]))
                if len(errors) != len(waiting):
                    raise ValueError(f"{len(errors)} answers for {len(waiting)} records")
            except Exception as exc:  # the caller's system may fail in any way
                errors = [f"{type(exc).__name__}: {exc}"] * len(waiting)
            keys = [record[columns.index(key)] for record in waiting]
            waiting.clear()
            return pd.DataFrame({key: keys, "inserted": [e is None for e in errors], "error": errors, "run": number})

        for batch in batches:
            for record in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                waiting.append(record)
                if len(waiting) == batch_size:
                    yield flush()
        if waiting:
            yield flush()

    ship_package(spark)
    todo = records.join(outcomes.where("inserted").select(key), key, "left_anti").select(*columns)
    spread(todo).mapInPandas(send, schema).write.mode("append").parquet(store)
    latest = spark.read.schema(schema).parquet(store).groupBy(key).agg(
        F.max_by(F.struct("inserted", "error"), F.struct("inserted", "run")).alias("_outcome"))
    return records.join(latest, key).select(*columns, "_outcome.inserted", "_outcome.error")
