import pytest

from compare import assert_same, rows_of
from tidewater.plans import items

CASES = [
    ("product_search_ingest", items.PRODUCT_SEARCH_INGEST_SQL),
    ("popular_products", items.POPULAR_PRODUCTS_SQL),
    ("product_price_summary", items.PRODUCT_PRICE_SUMMARY_SQL),
    ("keyword_search", items.KEYWORD_SEARCH_SQL),
    ("sort_by_price", items.SORT_BY_PRICE_SQL),
    ("head", items.HEAD_SQL),
    ("row_count", items.ROW_COUNT_SQL),
    ("unwrap_items", items.UNWRAP_ITEMS_SQL),
    ("shop_item_rollup", items.SHOP_ITEM_ROLLUP_SQL),
    ("product_catalog_upsert", items.PRODUCT_CATALOG_UPSERT_SQL),
    ("item_price_changes", items.ITEM_PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_item_jobs_match_sql(spark, base, name, sql):
    assert_same(getattr(items, name)(spark, base), base, sql)


@pytest.mark.parametrize("name,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_item_jobs_on_odd_rows(spark, odd_base, name, sql):
    assert_same(getattr(items, name)(spark, odd_base), odd_base, sql)


def test_quarantine_holds_every_unusable_response(spark, base):
    from tidewater.sources.tables import read_table
    responses = read_table(spark, base, "api_responses")
    q = items.quarantine(responses)
    reasons = {r.reason for r in q.collect()}
    assert reasons and all(r for r in reasons)
    usable = items.usable_item_responses(responses).count()
    total = responses.filter("endpoint = 'item_search'").select("response_id").distinct().count()
    assert usable + q.count() == total


def test_approx_quantiles_within_rank_error(spark, base):
    import math
    got = {r.keyword: r for r in items.item_price_quantiles_approx(spark, base).collect()}
    rows = items.load_items(spark, base, keep=("query",)).filter("item_price is not null").collect()
    by_kw = {}
    for r in rows:
        by_kw.setdefault(r.query, []).append(r.item_price)
    assert set(got) == set(by_kw)
    for kw, prices in by_kw.items():
        prices.sort()
        n = len(prices)
        assert got[kw].n == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(got[kw], name)
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_catalog_upsert_rerun_is_idempotent(spark, base, tmp_path):
    first = rows_of(items.product_catalog_upsert(spark, base, out=str(tmp_path / "cat")))
    second = rows_of(items.product_catalog_upsert(spark, base, out=str(tmp_path / "cat")))
    assert first == second


def test_item_quarantine_reasons(spark, base):
    import json
    got = {r.response_id: r.reason for r in items.item_quarantine(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/api_responses.parquet").filter("endpoint = 'item_search'").collect()
    for r in raw:
        if r.status != 200:
            assert got[r.response_id] == f"status {r.status}"
        elif r.body is None:
            assert got[r.response_id] == "null body"
        else:
            try:
                ok = isinstance(json.loads(r.body), dict)
            except ValueError:
                ok = False
            assert (r.response_id in got) == (not ok)


def test_price_changes_across_hour_buckets(spark):
    import datetime as dt
    t = lambda h, m: dt.datetime(2026, 5, 1, h, m, tzinfo=dt.timezone.utc)
    # Made-up observations for the test: changes inside one hour, across hours, to and from NULL.
    rows = [("a", 1, t(1, 0), 100), ("a", 2, t(1, 5), 100), ("a", 3, t(1, 9), 120), ("a", 4, t(3, 0), 120),
            ("a", 5, t(3, 1), None), ("a", 6, t(7, 0), 90), ("b", 7, t(1, 0), 5)]
    obs = spark.createDataFrame(rows, "item_code string, response_id long, requested_at timestamp, item_price long")
    got = sorted((r.response_id, r.previous_price, r.item_price) for r in items.price_changes(obs).collect())
    assert got == [(3, 100, 120), (5, 120, None), (6, None, 90)]


def test_an_odd_number_becomes_null_and_its_response_stays(spark):
    # Made-up response body for the test.
    import json
    prices = [10, 10.5, 10.0, "12", "n/a", None]
    body = json.dumps({"hits": 6, "Items": [{"Item": {"itemCode": str(i), "itemPrice": p}} for i, p in enumerate(prices)]})
    df = spark.createDataFrame([(1, "item_search", 200, body)], "response_id long, endpoint string, status int, body string")
    got = {r.position: r.item_price for r in items.item_rows(df).collect()}
    assert got == {0: 10, 1: None, 2: 10, 3: 12, 4: None, 5: None}
