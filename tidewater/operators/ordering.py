"""Global row numbering without funnelling rows through one task.

``Window.orderBy`` with no partition moves every row into a single task.
Instead the frame is range-partitioned by the sort keys, each row is tagged
with its partition and position, the tagged frame is checkpointed (so the
numbering is fixed even if executors are lost and tasks re-run), the rows per
partition are counted (one small row per partition) and each partition's
start offset is added to the position within it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0) -> DataFrame:
    """Add ``name`` numbering rows ``start, start+1, ...`` in ``order`` (a total order)."""
    tagged = reliable_checkpoint(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = dict(tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("n")).collect())
    if not counts:
        return tagged.withColumn(name, F.lit(None).cast("long")).drop("_mid")
    offsets = accumulate((counts.get(pid, 0) for pid in range(max(counts))), initial=start)
    offset = F.array(*[F.lit(n).cast("long") for n in offsets])[part.cast("int")]  # found by place, not searched for
    local = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return tagged.withColumn(name, (offset + local).cast("long")).drop("_mid")
