"""Top-k rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank", salt_from: str | None = None, salts: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    With ``salt_from`` (a column spread evenly within groups, e.g. an id) the
    selection runs in two rounds: top ``k`` per (group, salt) first, then top
    ``k`` over the at most ``salts * k`` survivors of each group.  A group
    holding a third of all rows is then spread over ``salts`` tasks instead of
    one.  ``order`` must be a total order so ranks are deterministic.
    """
    if salt_from is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)))
        w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k) \
            .drop("_r1", "_salt")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
