"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import reliable_checkpoint, ship_package

BITMAP_BITS = 27  # 16 MB, whatever the number of hashes


def texts_of(docs: DataFrame) -> DataFrame:
    """Only doc_id (long) and text (string), whatever else the table carries."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def in_batches(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """Run ``function`` over Arrow batches inside the tasks, with this package available there."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint, once the shuffle files of finished steps are released.

    Spark deletes these files only when the driver collects the frames they
    belong to.  A driver with memory to spare may not do so for hours, and a job
    of many steps would keep the shuffles of them all on the executors' disks.
    """
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return reliable_checkpoint(df)


def hash_bitmap(hashes: DataFrame, bits: int = BITMAP_BITS) -> bytes:
    """A bitmap of fixed size with a bit set for every hash in the frame's only column.

    Tasks use it to skip rows that cannot match.  More hashes fill it up, which
    lets more rows through to the join that follows and never hides one.
    """
    place = F.pmod(hashes.columns[0], F.lit(1 << bits)) + 1
    pages = (hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("set")).collect())
    out = bytearray(1 << bits - 3)
    for page in pages:
        out[(page["page"] - 1) * 4096:page["page"] * 4096] = page["set"]
    return bytes(out)


def may_contain(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes have their bit set."""
    known = np.frombuffer(bitmap, np.uint8)
    place = hashes & np.uint64(len(known) * 8 - 1)
    return known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def salted(column: str, salts: int) -> Column:
    """A number below ``salts`` for each row, to split the rows of a frequent key."""
    return F.pmod(F.xxhash64(column), F.lit(salts)).cast("int")


def every_salt(salts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
