import pytest

from compare import assert_same, rows_of
from tidewater.plans import listings as L

CASES = [
    ("reindex", L.REINDEX_SQL),
    ("append_snapshot", L.APPEND_SNAPSHOT_SQL),
    ("history_table", L.HISTORY_TABLE_SQL),
    ("room_history_dedupe", L.ROOM_HISTORY_DEDUPE_SQL),
    ("listing_current_upsert", L.LISTING_CURRENT_UPSERT_SQL),
    ("rent_change_history", L.RENT_CHANGE_HISTORY_SQL),
    ("listing_rent_stats", L.LISTING_RENT_STATS_SQL),
    ("date_stamp", L.DATE_STAMP_SQL),
    ("image_formula", L.IMAGE_FORMULA_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_listing_jobs_match_sql(spark, base, name, sql):
    assert_same(getattr(L, name)(spark, base), base, sql)


@pytest.mark.parametrize("name,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_listing_jobs_on_odd_rows(spark, odd_base, name, sql):
    assert_same(getattr(L, name)(spark, odd_base), odd_base, sql)


# A made-up listing page for the test: an unclosed div, markup inside a script,
# a building without rooms, a missing administration fee and multi-class elements.
PAGE = """<html><head><script>var s = "<div class='cassetteitem'><tr class='js-cassette_link'>";</script></head>
<body><div class="cassetteitem-header">x</div>
<div class="cassetteitem extra">
 <img class="js-linkImage other" rel="B1.jpg">
 <li class="cassetteitem_detail-col1">
  Tokyo 1 </li>
 <div class="cassetteitem_detail-text">Line A 5 min</div><div class="cassetteitem_detail-text">Line B</div>
 <li class="cassetteitem_detail-col3"><div>age 3</div><div>5 floors</div></li>
 <div class="unclosed">
 <table><tr class="js-cassette_link x"><td><img rel="P1.jpg"></td>
   <td><span class="cassetteitem_other-emphasis bold">8.5万円</span></td>
   <td><span class="cassetteitem_price cassetteitem_price--deposit">-</span></td>
   <td><span class="cassetteitem_menseki">25.5m<sup>2</sup></span></td>
   <td><a class="js-cassette_link_href" href="/room/1">d</a></td></tr></table>
</div>
<div class="cassetteitem"><li class="cassetteitem_detail-col1">Empty</li></div>
<div class="cassetteitem">
 <li class="cassetteitem_detail-col1">Osaka</li>
 <table><tr class="js-cassette_link"><td><span class="cassetteitem_price--administration">5000円</span></td></tr></table>
</div>
</body></html>"""


def test_rooms_of_page_handles_odd_markup():
    rooms = L.rooms_of_page(PAGE)
    assert len(rooms) == 2
    first, second = rooms
    assert first["building_image"] == '=IMAGE("B1.jpg")'
    assert first["address"] == "\n  Tokyo 1 "
    assert first["station_walk"] == "Line A 5 min"
    assert (first["building_age"], first["floors"]) == ("age 3", "5 floors")
    assert first["floor_plan_image"] == '=IMAGE("P1.jpg")'
    assert first["rent"] == "8.5万円" and first["admin_fee"] is None and first["deposit"] == "-"
    assert first["area"] == "25.5m2"
    assert first["detail_url"] == "https://rent.example.jp/room/1"
    # the unclosed div makes the later buildings nest inside the first one;
    # the room still belongs to its nearest enclosing building
    assert second["address"] == "Osaka" and second["admin_fee"] == "5000円"
    assert second["rent"] is None and second["detail_url"] is None
    assert [r["room_pos"] for r in rooms] == [0, 1]


def test_snapshot_append_puts_new_rows_first_and_is_rerunnable(spark, small_base, tmp_path):
    import datetime as dt
    out = str(tmp_path / "append")
    day = dt.date(2027, 1, 10)
    first = L.listing_snapshot_append(spark, small_base, run_date=day, out=out)
    rows = first.orderBy("row_index").collect()
    stored = spark.read.parquet(f"{small_base}/room_history.parquet").count()
    new = [r for r in rows if r.updated_on == "2027/01/10"]
    assert len(rows) == stored + len(new) and new
    assert all(r.row_index == i for i, r in enumerate(rows))
    assert all(r.updated_on == "2027/01/10" for r in rows[:len(new)])
    L.listing_snapshot_append(spark, small_base, run_date=day, out=out)
    history = spark.read.parquet(f"{out}/history")
    assert history.count() == len(new)


def test_absolute_url_matches_parser(spark, base):
    pages = spark.read.parquet(f"{base}/listing_pages.parquet").filter("status = 200").collect()
    want = sorted(((p.page_id, i, h, None if h is None else "https://rent.example.jp" + h)
                   for p in pages for i, h in enumerate(L.links_of_page(p.html))), key=repr)
    assert rows_of(L.absolute_url(spark, base)) == want


def test_current_rooms_merge_is_idempotent_and_order_free(spark, base, tmp_path):
    from pyspark.sql import functions as F
    from tidewater.sources.tables import read_table
    rows = read_table(spark, base, "room_history", with_position=True)
    day = F.to_date("updated_on", "yyyy/MM/dd")
    whole = str(tmp_path / "whole")
    parts = str(tmp_path / "parts")
    L.merge_snapshots(spark, whole, rows)
    L.merge_snapshots(spark, parts, rows.filter(day >= "2026-06-01"))
    L.merge_snapshots(spark, parts, rows.filter(day < "2026-06-01"))
    L.merge_snapshots(spark, parts, rows.filter(day < "2026-06-01"))  # merged twice
    a = rows_of(L.current_table(spark, whole).select(*L.CURRENT_COLUMNS))
    b = rows_of(L.current_table(spark, parts).select(*L.CURRENT_COLUMNS))
    assert a == b and len(a) > 0
