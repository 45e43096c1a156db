"""Rental listing pages: room extraction, the dated history and its analyses.

Extraction runs per page in Arrow batches (``mapInPandas``): the page's HTML
never leaves its task, each page is parsed once, and a page that fails to
parse yields an error row instead of stopping the job.  Everything after
extraction -- stamping, appending, numbering, merging -- is DataFrame work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import utc_date
from tidewater.functions.text import image_formula as _image_formula
from tidewater.functions.text import with_prefix
from tidewater.operators import html as H
from tidewater.operators.ordering import number_rows
from tidewater.session import reliable_checkpoint, ship_package, spread, work_path
from tidewater.sources.landing import read_landed, replace_table
from tidewater.sources.tables import ROOM_COLUMNS, read_table, stored_order, table_path

SITE_ORIGIN = "https://rent.example.jp"

# Listing selectors: (output column, tag, class token) found inside a building or a room.
BUILDING_TEXT = [("address", "li", "cassetteitem_detail-col1"),
                 ("station_walk", "div", "cassetteitem_detail-text")]
ROOM_TEXT = [("rent", "span", "cassetteitem_other-emphasis"),
             ("admin_fee", "span", "cassetteitem_price--administration"),
             ("deposit", "span", "cassetteitem_price--deposit"),
             ("key_money", "span", "cassetteitem_price--gratuity"),
             ("layout", "span", "cassetteitem_madori"),
             ("area", "span", "cassetteitem_menseki")]
BUILDING_CLASS, ROOM_TAG, ROOM_CLASS = "cassetteitem", "tr", "js-cassette_link"
LINK_CLASS = "js-cassette_link_href"

EXTRACTED_FIELDS = ["building_image", "address", "station_walk", "building_age", "floors",
                    "floor_plan_image", "rent", "admin_fee", "deposit", "key_money", "layout",
                    "area", "detail_url"]
EXTRACT_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("building", T.IntegerType()),
     T.StructField("room", T.IntegerType()), T.StructField("room_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in EXTRACTED_FIELDS]
    + [T.StructField("error", T.StringType())])


def _formula(url: str | None) -> str | None:
    return None if url is None else '=IMAGE("' + url + '")'


def rooms_of_page(html: str, origin: str = SITE_ORIGIN) -> list[dict]:
    """One dict per room, each with its building's fields, in document order."""
    root = H.parse(html)
    buildings = [b for b in root.find_all(cls=BUILDING_CLASS)]
    index = {id(b): i for i, b in enumerate(buildings)}
    rooms_by_building: dict[int, list] = {}
    for pos, room in enumerate(root.find_all(ROOM_TAG, ROOM_CLASS)):
        owner = room.parent
        while owner is not None and id(owner) not in index:
            owner = owner.parent
        if owner is not None:
            rooms_by_building.setdefault(index[id(owner)], []).append((pos, room))
    out = []
    for b_idx in sorted(rooms_by_building):
        b = buildings[b_idx]
        col3 = b.find("li", "cassetteitem_detail-col3")
        divs = list(col3.find_all("div")) if col3 is not None else []
        shared = {"building_image": _formula(H.attr_of(b.find("img", "js-linkImage"), "rel")),
                  "building_age": divs[0].text if len(divs) > 0 else None,
                  "floors": divs[1].text if len(divs) > 1 else None}
        for name, tag, cls in BUILDING_TEXT:
            shared[name] = H.text_of(b.find(tag, cls))
        for r_idx, (pos, room) in enumerate(rooms_by_building[b_idx]):
            row = dict(shared, building=b_idx, room=r_idx, room_pos=pos)
            row["floor_plan_image"] = _formula(H.attr_of(room.find("img"), "rel"))
            for name, tag, cls in ROOM_TEXT:
                row[name] = H.text_of(room.find(tag, cls))
            href = H.attr_of(room.find("a", LINK_CLASS), "href")
            row["detail_url"] = None if href is None else origin + href
            out.append(row)
    return out


def extract_rooms(pages: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """(page_id, html) -> one row per room plus one error row per unparsable page."""
    import pandas as pd

    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                try:
                    for r in rooms_of_page(html, origin):
                        rows.append({"page_id": page_id, **r, "error": None})
                except Exception as exc:  # one bad page must not stop the others
                    rows.append({"page_id": page_id, "error": f"{type(exc).__name__}: {exc}"})
            yield pd.DataFrame(rows, columns=EXTRACT_SCHEMA.fieldNames())

    ship_package(pages.sparkSession)
    return spread(pages.select("page_id", "html"), "page_id").mapInPandas(run, EXTRACT_SCHEMA)


def links_of_page(html: str, cls: str = LINK_CLASS) -> list[str | None]:
    return [a.attrs.get("href") for a in H.parse(html).find_all("a", cls)]


def extract_links(pages: DataFrame, cls: str = LINK_CLASS) -> DataFrame:
    """(page_id, position, href) for every ``a`` with class token ``cls``."""
    import pandas as pd
    schema = "page_id long, position int, href string"

    def run(batches):
        for pdf in batches:
            rows = [(pid, i, href) for pid, html in zip(pdf["page_id"], pdf["html"])
                    for i, href in enumerate(links_of_page(html, cls))]
            yield pd.DataFrame(rows, columns=["page_id", "position", "href"])

    ship_package(pages.sparkSession)
    return spread(pages.select("page_id", "html"), "page_id").mapInPandas(run, schema)


def ok_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_pages").filter(F.col("status") == 200)


def default_run_date(pages: DataFrame) -> dt.date:
    """The UTC day of the latest fetch, used when no run date is given."""
    latest = pages.agg(F.max(utc_date("fetched_at")).alias("d")).collect()[0]["d"]
    return latest or dt.date.today()


def stamp(rooms: DataFrame, updated_on) -> DataFrame:
    """Add the run-day text and the constant favourite flag, in sheet column order."""
    return rooms.withColumns({"updated_on": updated_on, "favourite": F.lit(False)})


def write_history_day(rooms: DataFrame, history: str) -> None:
    """Write one snapshot day into the date-partitioned history.

    Dynamic partition overwrite replaces only that day's partition, so a rerun
    or a restarted append for the same day never duplicates it.
    """
    (rooms.withColumn("snapshot_date", F.to_date("updated_on", "yyyy/MM/dd"))
     # rebalance groups each day's rows into few files; adaptive execution splits a huge day
     .hint("rebalance", "snapshot_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(history))


def listing_snapshot_append(spark: SparkSession, base: str, run_date: dt.date | None = None,
                            out: str | None = None) -> DataFrame:
    """Extract rooms from today's pages, store them as the run day's history
    partition, and return them ahead of the stored sheet, numbered from 0."""
    out = out or work_path(spark, "listing_snapshot_append", table_path(base, "listing_pages"))
    pages = ok_pages(spark, base)
    run_date = run_date or default_run_date(pages)
    extracted = reliable_checkpoint(extract_rooms(pages))
    extracted.filter(F.col("error").isNotNull()).select("page_id", "error") \
        .write.mode("overwrite").parquet(f"{out}/page_errors")
    new = stamp(extracted.filter(F.col("error").isNull()),
                F.lit(run_date.strftime("%Y/%m/%d")))
    write_history_day(new.select(*ROOM_COLUMNS), f"{out}/history")
    fresh = new.select(F.lit(0).alias("_src"), "page_id", "building", "room",
                       F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_row"),
                       *ROOM_COLUMNS)
    stored = read_table(spark, base, "room_history", with_position=True).select(
        F.lit(1).alias("_src"), F.lit(None).cast("long").alias("page_id"),
        F.lit(None).cast("int").alias("building"), F.lit(None).cast("int").alias("room"),
        "_file", "_row", *ROOM_COLUMNS)
    combined = fresh.unionByName(stored)
    order = [F.col(c).asc() for c in ["_src", "page_id", "building", "room", "_file", "_row"]]
    return number_rows(combined, order, "row_index").select("row_index", *ROOM_COLUMNS)


def absolute_url(spark: SparkSession, base: str, origin: str = SITE_ORIGIN) -> DataFrame:
    """Every room detail link of the fetched pages with the site origin prefixed."""
    links = extract_links(ok_pages(spark, base))
    return links.select("page_id", "position", "href",
                        with_prefix(origin, F.col("href")).alias("url"))


def date_stamp(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "listing_pages")
    return pages.select("page_id", F.date_format(utc_date("fetched_at"), "yyyy/MM/dd").alias("fetched_on"))


def image_formula(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "pages")
    return pages.select("page_id", _image_formula(F.col("url")).alias("formula"))


# ---- stored history ------------------------------------------------------

def _snapshot_date():
    return F.to_date(F.col("updated_on"), "yyyy/MM/dd")


def reindex(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows numbered from 0, newest snapshot date first, stored order within a date."""
    rows = read_table(spark, base, "room_history", with_position=True)
    order = [_snapshot_date().desc_nulls_last(), *stored_order()]
    return number_rows(rows, order, "row_index").select("row_index", *ROOM_COLUMNS)


def append_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The latest snapshot (its columns reversed, without favourite) put before all
    stored rows; columns are matched by name and missing ones become NULL."""
    rows = read_table(spark, base, "room_history", with_position=True)
    latest = rows.agg(F.max(_snapshot_date()).alias("d"))
    newest = rows.join(F.broadcast(latest), _snapshot_date() == F.col("d")).drop("d")
    new_cols = [c for c in reversed(ROOM_COLUMNS) if c != "favourite"]
    new = newest.select(*new_cols, "_file", "_row").withColumn("_src", F.lit(0))
    combined = new.unionByName(rows.withColumn("_src", F.lit(1)), allowMissingColumns=True)
    order = [F.col("_src").asc(), *stored_order()]
    return number_rows(combined, order, "row_index").select("row_index", *ROOM_COLUMNS)


def history_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store the sheet partitioned by snapshot date and read it back."""
    out = out or work_path(spark, "history_table", table_path(base, "room_history"))
    write_history_day(read_table(spark, base, "room_history"), out)
    back = spark.read.parquet(out)
    return back.select(F.col("snapshot_date").cast("date"), *ROOM_COLUMNS)


DEDUPE_COLUMNS = ["updated_on", "detail_url", "rent", "admin_fee", "deposit", "key_money", "layout",
                  "area", "address", "station_walk", "building_age", "floors", "building_image",
                  "floor_plan_image", "favourite"]


def room_history_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Exactly repeated rows collapsed, with the number of copies (NULLs compare equal)."""
    rows = read_table(spark, base, "room_history")
    return rows.groupBy(*DEDUPE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


CURRENT_COLUMNS = ["detail_url", "address", "rent", "admin_fee", "layout", "area", "first_seen",
                   "last_seen", "n_snapshots"]


def current_rows(rows: DataFrame) -> DataFrame:
    """One current row per detail_url: latest date, the row stored last within it.

    ``max_by`` over a (date, file, row) key is a partial aggregate, so a room
    seen on many days never gathers all its rows in one task.
    """
    key = F.struct(_snapshot_date().alias("d"), F.col("_file"), F.col("_row"))
    payload = F.struct("address", "rent", "admin_fee", "layout", "area")
    agg = rows.groupBy("detail_url").agg(
        F.max_by(payload, key).alias("cur"), F.min(_snapshot_date()).alias("first_seen"),
        F.max(_snapshot_date()).alias("last_seen"),
        F.count_distinct(_snapshot_date()).alias("n_snapshots"))
    return agg.select("detail_url", "cur.*", "first_seen", "last_seen", "n_snapshots")


def merge_snapshots(spark: SparkSession, table: str, snapshot_rows: DataFrame) -> DataFrame:
    """Merge snapshot rows (read ``with_position``) into the current-rooms table.

    The table keeps a sightings set (detail_url, snapshot_date) and, per room,
    the current row with its ordering key (date, file, row).  Both merges are
    unions followed by keyed aggregation, so merging a snapshot a second time
    changes nothing, and merging in parts equals merging everything at once.
    """
    date = _snapshot_date()
    new_sightings = snapshot_rows.select("detail_url", date.alias("snapshot_date"))
    new_rows = snapshot_rows.select(
        "detail_url", F.struct(date.alias("d"), F.col("_file"), F.col("_row")).alias("k"),
        F.struct("address", "rent", "admin_fee", "layout", "area").alias("cur"))
    old_sightings = read_landed(spark, f"{table}/sightings")
    old_rows = read_landed(spark, f"{table}/rows")
    sightings = new_sightings if old_sightings is None else old_sightings.unionByName(new_sightings)
    rows = new_rows if old_rows is None else old_rows.unionByName(new_rows)
    replace_table(sightings.dropDuplicates(), f"{table}/sightings")
    replace_table(rows.groupBy("detail_url").agg(F.max_by("cur", "k").alias("cur"), F.max("k").alias("k")),
                  f"{table}/rows")
    return current_table(spark, table)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per room: current fields, first and last sighting and distinct dates."""
    sightings = read_landed(spark, f"{table}/sightings")
    rows = read_landed(spark, f"{table}/rows")
    seen = sightings.groupBy("detail_url").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").alias("n_snapshots"))
    return rows.join(seen, rows["detail_url"].eqNullSafe(seen["detail_url"])).select(
        rows["detail_url"], "cur.*", "first_seen", "last_seen", "n_snapshots")


def listing_current_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the stored snapshots into the current-rooms table and return it."""
    out = out or work_path(spark, "listing_current", table_path(base, "room_history"))
    merge_snapshots(spark, out, read_table(spark, base, "room_history", with_position=True))
    return current_table(spark, out).select(*CURRENT_COLUMNS)


def rent_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a room's displayed rent between consecutive snapshot dates."""
    from pyspark.sql import Window
    rows = read_table(spark, base, "room_history", with_position=True)
    daily = rows.groupBy("detail_url", _snapshot_date().alias("snapshot_date")).agg(
        F.max_by("rent", F.struct("_file", "_row")).alias("rent"))
    w = Window.partitionBy("detail_url").orderBy("snapshot_date")
    walked = daily.withColumn("previous_rent", F.lag("rent").over(w)) \
        .withColumn("_n", F.row_number().over(w))
    changed = walked.filter((F.col("_n") > 1) & ~F.col("rent").eqNullSafe(F.col("previous_rent")))
    return changed.select("detail_url", "snapshot_date", "previous_rent", "rent")


def listing_rent_stats(spark: SparkSession, base: str) -> DataFrame:
    """Median and count of current monthly rents in yen by prefecture and layout."""
    cur = current_rows(read_table(spark, base, "room_history", with_position=True))
    number = F.regexp_extract(F.col("rent"), r"^([0-9]+(?:\.[0-9]+)?)万円$", 1)
    rent_yen = F.when(number != "", F.round(number.cast("double") * 10000))
    pref = F.regexp_extract(F.col("address"), r"^(.*?[都道府県])", 1)
    rows = cur.select(F.when(pref != "", pref).alias("prefecture"), "layout",
                      rent_yen.alias("rent_yen")).filter(F.col("rent_yen").isNotNull())
    return rows.groupBy("prefecture", "layout").agg(
        F.count(F.lit(1)).alias("n_rooms"), F.percentile("rent_yen", 0.5).alias("median_rent"))


# ---- reference SQL (DuckDB) ---------------------------------------------

_ROOM_SELECT = ", ".join(ROOM_COLUMNS)
_STORED = "(SELECT *, row_number() OVER () AS pos FROM room_history)"

REINDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY strptime(updated_on, '%Y/%m/%d') DESC, pos) - 1 AS row_index, {_ROOM_SELECT}
FROM {_STORED}"""

APPEND_SNAPSHOT_SQL = f"""
WITH s AS {_STORED},
latest AS (SELECT max(strptime(updated_on, '%Y/%m/%d')) AS d FROM s),
u AS (SELECT 0 AS src, pos, {", ".join(c if c != "favourite" else "NULL::BOOLEAN AS favourite" for c in ROOM_COLUMNS)}
      FROM s, latest WHERE strptime(updated_on, '%Y/%m/%d') = d
      UNION ALL SELECT 1, pos, {_ROOM_SELECT} FROM s)
SELECT row_number() OVER (ORDER BY src, pos) - 1 AS row_index, {_ROOM_SELECT} FROM u"""

HISTORY_TABLE_SQL = f"SELECT CAST(strptime(updated_on, '%Y/%m/%d') AS DATE) AS snapshot_date, {_ROOM_SELECT} FROM room_history"

ROOM_HISTORY_DEDUPE_SQL = f"""
SELECT {", ".join(DEDUPE_COLUMNS)}, count(*) AS copies FROM room_history GROUP BY ALL"""

_CURRENT_CTE = f"""
s AS (SELECT *, CAST(strptime(updated_on, '%Y/%m/%d') AS DATE) AS d FROM {_STORED}),
cur AS (
  SELECT detail_url, address, rent, admin_fee, layout, area,
         min(d) OVER (PARTITION BY detail_url) AS first_seen,
         max(d) OVER (PARTITION BY detail_url) AS last_seen,
         row_number() OVER (PARTITION BY detail_url ORDER BY d DESC, pos DESC) AS rn
  FROM s),
nd AS (SELECT detail_url, count(DISTINCT d) AS n_snapshots FROM s GROUP BY detail_url),
current AS (SELECT cur.detail_url, address, rent, admin_fee, layout, area, first_seen, last_seen, n_snapshots
            FROM cur JOIN nd ON cur.detail_url IS NOT DISTINCT FROM nd.detail_url WHERE rn = 1)"""

LISTING_CURRENT_UPSERT_SQL = f"WITH {_CURRENT_CTE} SELECT * FROM current"

RENT_CHANGE_HISTORY_SQL = f"""
WITH s AS (SELECT *, CAST(strptime(updated_on, '%Y/%m/%d') AS DATE) AS d FROM {_STORED}),
daily AS (SELECT detail_url, d AS snapshot_date, rent FROM (
            SELECT *, row_number() OVER (PARTITION BY detail_url, d ORDER BY pos DESC) AS rn FROM s) WHERE rn = 1),
w AS (SELECT *, lag(rent) OVER (PARTITION BY detail_url ORDER BY snapshot_date) AS previous_rent,
             row_number() OVER (PARTITION BY detail_url ORDER BY snapshot_date) AS n FROM daily)
SELECT detail_url, snapshot_date, previous_rent, rent FROM w
WHERE n > 1 AND rent IS DISTINCT FROM previous_rent"""

LISTING_RENT_STATS_SQL = f"""
WITH {_CURRENT_CTE},
r AS (SELECT nullif(regexp_extract(address, '^(.*?[都道府県])', 1), '') AS prefecture, layout,
             CASE WHEN regexp_full_match(rent, '[0-9]+(\\.[0-9]+)?万円')
                  THEN round(CAST(regexp_extract(rent, '^([0-9]+(\\.[0-9]+)?)万円$', 1) AS DOUBLE) * 10000) END AS rent_yen
      FROM current)
SELECT prefecture, layout, count(*) AS n_rooms, quantile_cont(rent_yen, 0.5) AS median_rent
FROM r WHERE rent_yen IS NOT NULL GROUP BY ALL"""

DATE_STAMP_SQL = "SELECT page_id, strftime(CAST(fetched_at AS DATE), '%Y/%m/%d') AS fetched_on FROM listing_pages"

IMAGE_FORMULA_SQL = "SELECT page_id, '=IMAGE(\"' || url || '\")' AS formula FROM pages"
