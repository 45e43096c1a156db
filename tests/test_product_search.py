import json

from tidewater.plans.product_search import fetch_products, search_client


def _body(count, *items):
    return json.dumps({"pageCount": count, "Items": list(items)})


# made-up answers of a search service by query and page; the count of "grow" rises on its second page
ANSWERS = {
    ("grow", 1): (200, _body(2, {"Item": {"itemCode": "a:1", "itemPrice": 5}})),
    ("grow", 2): (200, _body(3, {"Item": {"itemCode": "a:2", "itemPrice": "odd"}}, {"Item": "text"}, "x")),
    ("grow", 3): (200, _body(3, {"Item": {"itemCode": "a:1", "itemPrice": 7.0}})),
    ("shrink", 1): (200, _body(4, {"Item": {"itemCode": "b:1"}})),
    ("shrink", 2): (500, "down"),
    ("shrink", 3): (200, _body(3)),
    ("shrink", 4): (200, _body(4, {"Item": {"itemCode": "never reached"}})),
    ("cut", 1): (200, '{"pageCount": 9, "Items": ['),
    ("object", 1): (200, '{"pageCount": 1, "Items": {"Item": 1}}'),
}


def test_walk_items_and_failures(spark, tmp_path):
    searches = spark.createDataFrame([(i, q) for i, q in enumerate(["grow", "shrink", "cut", "object", "gone"])] + [(0, "grow")],
                                     "search_id long, query string")
    answers = dict(ANSWERS)
    fetch = search_client(lambda: lambda query, page: answers[query, page], retries=1, backoff=0.0)
    for _ in range(2):  # a rerun replaces the table
        items = fetch_products(searches, fetch, str(tmp_path / "out"))
        got = sorted((r["search_id"], r["page"], r["position"], r["item_code"], r["item_price"]) for r in items.collect())
        assert got == [(0, 1, 0, "a:1", 5), (0, 2, 0, "a:2", None), (0, 2, 1, None, None), (0, 2, 2, None, None),
                       (0, 3, 0, "a:1", 7), (1, 1, 0, "b:1", None)]
    failures = {(r["search_id"], r["page"]): r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "failures")).collect()}
    assert failures.keys() == {(1, 2), (2, 1), (4, 1)} and failures[2, 1] == "malformed json"
    assert "status 500" in failures[1, 2]
