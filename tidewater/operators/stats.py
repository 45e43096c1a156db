"""Summary statistics as distributed aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DESCRIBE_COLUMNS = ["column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe_columns(df: DataFrame, columns: list[str], exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Per column: non-null count, mean, sample deviation, min, interpolated
    quartiles and max; one output row per column.

    The columns are unpivoted to (column_name, value) and aggregated by name in
    one shuffle with map-side partial aggregation.  Exact quartiles keep one
    counter per distinct value of a column; pass ``exact=False`` for
    approximate quartiles on columns with very many distinct values.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    qs = [0.25, 0.5, 0.75]
    if exact:
        quart = [F.percentile(F.col("value"), q).alias(f"p{int(q * 100)}") for q in qs]
    else:
        quart = [F.percentile_approx(F.col("value"), q, accuracy).alias(f"p{int(q * 100)}")
                 for q in qs]
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), *quart,
        F.max("value").alias("max"))
    return agg.select(*DESCRIBE_COLUMNS)


def padded_bounds(df: DataFrame, pads: dict[str, float]) -> DataFrame:
    """Per feature: ``lo = min - pad`` and ``hi = max + pad`` (one aggregation pass)."""
    aggs = []
    for c in pads:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    row = df.agg(*aggs)
    parts = [F.struct(F.lit(c).alias("feature"), (F.col(f"{c}__min") - F.lit(float(p))).alias("lo"),
                      (F.col(f"{c}__max") + F.lit(float(p))).alias("hi")) for c, p in pads.items()]
    return row.select(F.explode(F.array(*parts)).alias("b")).select("b.*")


def approx_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Exact non-null count and approximate quantiles of ``value`` per ``group``.

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    values whose rank error is at most ``n / accuracy``.
    """
    names = list(probs)
    agg = df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [probs[k] for k in names], accuracy).alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
