import base64
import email
import unicodedata
import urllib.parse
from email.header import decode_header, make_header

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of
from tidewater.functions.geo import decode_polyline, encode_polyline
from tidewater.plans import crm, routes, shops

CASES = [
    (crm, "crm_account_export", crm.CRM_ACCOUNT_EXPORT_SQL),
    (crm, "postal_address_lookup", crm.POSTAL_ADDRESS_LOOKUP_SQL),
    (shops, "shop_search_export", shops.SHOP_SEARCH_EXPORT_SQL),
    (shops, "shop_marker_clusters", shops.SHOP_MARKER_CLUSTERS_SQL),
    (routes, "route_summary_stats", routes.ROUTE_SUMMARY_STATS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_record_jobs_match_sql(spark, base, mod, name, sql):
    assert_same(getattr(mod, name)(spark, base), base, sql)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_record_jobs_on_odd_rows(spark, odd_base, mod, name, sql):
    assert_same(getattr(mod, name)(spark, odd_base), odd_base, sql)


def test_mail_payloads_decode(spark, base):
    rows = crm.mail_payload_batch(spark, base, sender="me@example.com", subject="件名 テスト",
                                  message_text="本文\nline two").collect()
    assert rows
    for r in rows[:50]:
        msg = email.message_from_bytes(base64.urlsafe_b64decode(r.raw + "=" * (-len(r.raw) % 4)))
        assert msg["To"] == r.to_address and msg["From"] == "me@example.com"
        assert str(make_header(decode_header(msg["Subject"]))) == "件名 テスト"
        assert msg.get_payload(decode=True).decode("utf-8") == "本文\nline two"
        assert "+" not in r.raw and "/" not in r.raw and "\n" not in r.raw


def test_request_url_matches_python_encoding(spark, base):
    got = dict(rows_of(shops.request_url(spark, base, "https://h.example.jp/api")))
    raw = spark.read.parquet(f"{base}/api_responses.parquet").collect()
    for r in raw:
        name = "keyword" if r.endpoint == "item_search" else "area"
        q = urllib.parse.quote_plus(r.query, safe="-._~")
        assert got[r.response_id] == f"https://h.example.jp/api/{r.endpoint}?format=json&{name}={q}&page={r.page}"


def test_shop_address_duplicates_match_python(spark, base):
    rows = shops.shop_rows(spark, base).filter("id is not null and address is not null").collect()
    by_addr = {}
    for r in rows:
        by_addr.setdefault(unicodedata.normalize("NFKC", r.address).strip(), set()).add(r.id)
    want = sorted(((a, len(ids), tuple(sorted(ids))) for a, ids in by_addr.items() if len(ids) >= 2), key=repr)
    assert rows_of(shops.shop_address_duplicates(spark, base)) == want


def test_polyline_roundtrip():
    pts = [(35.68123, 139.76712), (35.0, 135.5), (-33.86785, 151.20732), (0.0, 0.0)]
    assert decode_polyline(encode_polyline(pts)) == pts


def test_route_vertices_match_python_and_endpoints(spark, base):
    import json
    got = rows_of(routes.route_vertex_extract(spark, base))
    want = []
    for r in spark.read.parquet(f"{base}/route_responses.parquet").collect():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("error") is not None or not doc.get("routes"):
            continue
        geom = doc["routes"][0].get("geometry")
        if geom is None:
            continue
        pts = decode_polyline(geom)
        want += [(r.route_id, i, a, b) for i, (a, b) in enumerate(pts)]
        assert abs(pts[0][0] - r.origin_lat) <= 1.1e-5 and abs(pts[-1][1] - r.dest_lon) <= 1.1e-5
    from compare import _sorted
    assert got == _sorted(want)
    swapped = {r.route_id: r.path for r in routes.swap_coordinates(spark, base).collect()}
    for rid, seq, lat, lon in want:
        assert swapped[rid][seq] == [lon, lat]


def test_route_failures_complement_vertices(spark, base):
    failed = {r.route_id for r in routes.route_failures(spark, base).collect()}
    decoded = {r.route_id for r in routes.route_vertex_extract(spark, base).select("route_id").distinct().collect()}
    every = {r.route_id for r in spark.read.parquet(f"{base}/route_responses.parquet").select("route_id").collect()}
    assert failed and not (failed & decoded) and failed | decoded == every


def test_shop_address_duplicates_fold_width_and_edge_spaces(spark, tmp_path):
    import json
    import datetime as dt
    # Made-up shop responses for the test: the same address in full- and half-width digits,
    # with trailing half-width and ideographic spaces, plus one shop listed twice.
    shops_a = [{"id": "S1", "address": "東京都1-2-3", "name": "a"}, {"id": "S2", "address": "東京都１-２-３ ", "name": "b"}]
    shops_b = [{"id": "S3", "address": "東京都1-2-3　", "name": "c"}, {"id": "S1", "address": "東京都1-2-3", "name": "a"},
               {"id": "S4", "address": "大阪府9", "name": "d"}]
    body = lambda shops: json.dumps({"results": {"results_returned": str(len(shops)), "shop": shops}}, ensure_ascii=False)
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "shop_search", "Z1", 1, when, 200, body(shops_a)), (2, "shop_search", "Z1", 2, when, 200, body(shops_b))]
    df = spark.createDataFrame(rows, "response_id long, endpoint string, query string, page int, "
                                     "requested_at timestamp, status int, body string")
    df.coalesce(1).write.parquet(str(tmp_path / "api_responses.parquet"))
    got = [(r.norm_address, r.n_shops, r.shop_ids) for r in shops.shop_address_duplicates(spark, str(tmp_path)).collect()]
    assert got == [("東京都1-2-3", 3, ["S1", "S2", "S3"])]


def test_long_mails_have_short_lines(spark):
    subject, text = "お知らせ" * 40, "長い本文です。\n" * 500
    payload = crm.mail_payload(F.lit("to@example.com"), "me@example.com", subject, text)
    raw = base64.urlsafe_b64decode(spark.range(1).select(payload).first()[0])
    assert max(map(len, raw.split(b"\r\n"))) <= 78
    message = email.message_from_bytes(raw)
    assert message.get_payload(decode=True).decode("utf-8") == text
    assert str(make_header(decode_header(message["Subject"]))) == subject


def test_one_odd_value_costs_only_itself(spark):
    from tidewater.plans.items import item_rows
    # made-up answers with values of the wrong kind
    bodies = ['{"Items": [{"Item": "text"}, {"Item": {"itemCode": "a:1", "itemPrice": {"yen": 5}, "reviewAverage": "4.5"}}, 7]}',
              '{"Items": {"Item": {"itemCode": "b:1"}}}', '[{"Items": []}]', '{"Items": [', None]
    responses = spark.createDataFrame([(i, "item_search", 200, b) for i, b in enumerate(bodies)],
                                      "response_id long, endpoint string, status int, body string")
    rows = rows_of(item_rows(responses).select("response_id", "position", "item_code", "item_price", "review_average"))
    assert rows == [(0, 0, None, None, None), (0, 1, "a:1", None, 4.5), (0, 2, None, None, None)]


def test_route_with_numbers_as_text_or_missing(spark, tmp_path):
    # made-up answers: one distance is text, one is an object
    body = '{"routes": [{"summary": {"distance": %s, "duration": 2.0}, "geometry": "_p~iF~ps|U"}]}'
    rows = [(i, "a", "b", body % d) for i, d in enumerate(['"5"', '{"km": 1}', "7"])]
    spark.createDataFrame(rows, "route_id long, origin_name string, dest_name string, body string") \
        .write.parquet(str(tmp_path / "route_responses.parquet"))
    assert rows_of(routes.route_summary_stats(spark, str(tmp_path))) == [("a", "b", 3, 6.0, 2.0)]
    assert len(rows_of(routes.route_vertex_extract(spark, str(tmp_path), str(tmp_path / "out")))) == 3
