"""What the dated room history says about the market."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def listing_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot date: rooms listed, new, returned after a gap, and gone since the snapshot before.

    A room's dates are compared with the list of all snapshot dates: if its last
    sighting was not on the snapshot before, the room has returned; if its next
    one is not on the following snapshot, it is gone there.
    """
    seen = read_table(spark, base, "room_history").select(
        "detail_url", F.to_date("updated_on", "yyyy/MM/dd").alias("day")).where("detail_url is not null and day is not null").distinct()
    calendar = Window.orderBy("day")  # over one row per snapshot date
    days = seen.select("day").distinct().select(
        "day", F.lag("day").over(calendar).alias("before"), F.lead("day").over(calendar).alias("after"))
    sightings = Window.partitionBy("detail_url").orderBy("day")  # a room has one row per date at most
    rooms = (seen.withColumns({"last": F.lag("day").over(sightings), "next": F.lead("day").over(sightings)})
             .join(F.broadcast(days), "day"))

    def event(day, rooms, new, returned, gone):
        return F.struct(day.alias("snapshot_date"), *[x.cast("int").alias(n) for x, n in (
            (rooms, "n_rooms"), (new, "n_new"), (returned, "n_returned"), (gone, "n_gone"))])

    no, last = F.lit(False), F.col("last")
    here = event(F.col("day"), F.lit(True), last.isNull(), last.isNotNull() & (last != F.col("before")), no)
    later = event(F.col("after"), no, no, no, ~F.col("next").eqNullSafe(F.col("after")))
    events = rooms.select(F.inline(F.array(here, later))).where("snapshot_date is not null")
    return events.groupBy("snapshot_date").agg(*[F.sum(c).alias(c) for c in ("n_rooms", "n_new", "n_returned", "n_gone")])


def _number(column: str, before: str, after: str):
    """The number between two texts in ``column``, or NULL."""
    return F.regexp_extract(column, before + r"([0-9]+(?:\.[0-9]+)?)" + after, 1).try_cast("double")


FEATURES = ("size", "age", "walk")


def room_rent_estimates(spark: SparkSession, base: str) -> DataFrame:
    """What a room of its layout, size, age and way to the station usually costs a month, beside what it costs.

    One least-squares fit over the latest row of every room, with a constant per
    layout.  Values and features are centred by layout, which leaves one small
    system of equations for all rooms.  Rooms with a missing figure are left out.
    """
    rows = read_table(spark, base, "room_history", with_position=True)
    latest = F.struct(F.to_date("updated_on", "yyyy/MM/dd"), "_file", "_row")
    texts = F.struct("layout", "rent", "admin_fee", "area", "building_age", "station_walk")
    current = rows.groupBy("detail_url").agg(F.max_by(texts, latest).alias("room")).select("detail_url", "room.*")
    fee = F.when(F.col("admin_fee") == "-", 0.0).otherwise(_number("admin_fee", "", "円"))
    rooms = current.select(
        "detail_url", "layout", F.round(_number("rent", "", "万円") * 10000 + fee).cast("long").alias("monthly_yen"),
        _number("area", "", "m2").alias("size"), _number("station_walk", "歩", "分").alias("walk"),
        F.when(F.col("building_age") == "新築", 0.0).otherwise(_number("building_age", "築", "年")).alias("age")).dropna(
            subset=["monthly_yen", *FEATURES])

    columns = [*FEATURES, "monthly_yen"]
    pairs = [(a, b) for a in FEATURES for b in columns]
    layouts = rooms.groupBy("layout").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in columns],
        *[(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")) * F.count("*")).alias(f"{a}_{b}") for a, b in pairs])
    sums = layouts.agg(*[F.coalesce(F.sum(f"{a}_{b}"), F.lit(0.0)).alias(f"{a}_{b}") for a, b in pairs]).first()
    products = np.array([[sums[f"{a}_{b}"] for b in columns] for a in FEATURES])
    scale = np.sqrt(np.maximum(products.diagonal(), 0))
    scale[scale == 0] = 1
    weights = np.linalg.lstsq(products[:, :-1] / np.outer(scale, scale), products[:, -1] / scale, rcond=1e-10)[0] / scale

    means = layouts.select(F.col("layout").alias("_layout"), *[f"mean_{c}" for c in columns])
    expected = F.col("mean_monthly_yen")
    for name, weight in zip(FEATURES, weights):
        expected += (F.col(name) - F.col(f"mean_{name}")) * float(weight)
    return rooms.join(means, F.col("layout").eqNullSafe(F.col("_layout"))).select(
        "detail_url", "layout", "monthly_yen", expected.alias("expected_yen"))


# ---- reference SQL (DuckDB) ---------------------------------------------

LISTING_TURNOVER_SQL = """
WITH s AS (SELECT DISTINCT detail_url, CAST(strptime(updated_on, '%Y/%m/%d') AS DATE) AS d FROM room_history WHERE detail_url IS NOT NULL),
n AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM (SELECT DISTINCT d FROM s)),
r AS (SELECT detail_url, i FROM s JOIN n USING (d))
SELECT n.d AS snapshot_date,
       (SELECT count(*) FROM r WHERE r.i = n.i) AS n_rooms,
       (SELECT count(*) FROM r WHERE r.i = n.i AND detail_url NOT IN (SELECT detail_url FROM r q WHERE q.i < n.i)) AS n_new,
       (SELECT count(*) FROM r WHERE r.i = n.i AND detail_url IN (SELECT detail_url FROM r q WHERE q.i < n.i)
          AND detail_url NOT IN (SELECT detail_url FROM r q WHERE q.i = n.i - 1)) AS n_returned,
       (SELECT count(*) FROM r WHERE r.i = n.i - 1 AND detail_url NOT IN (SELECT detail_url FROM r q WHERE q.i = n.i)) AS n_gone
FROM n"""
