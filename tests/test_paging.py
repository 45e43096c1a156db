from tidewater.plans import paging


def test_paging_follows_reported_page_counts(spark, tmp_path):
    # Made-up service answers for the test: search "a" has three pages, "b" stops at page 1.
    body = '{{"page": {p}, "pageCount": 3, "Items": [{{"Item": {{}}}}]}}'
    rows = [("item_search", "a", p, 10 + p, 200, body.format(p=p)) for p in (1, 2, 3, 4)]
    rows += [("item_search", "b", 1, 20, 200, '{"page": 1, "pageCount": 1, "Items": []}')]
    rows += [("shop_search", "c", 1, 30, 200,
              '{"results": {"results_available": 5, "results_returned": "2", "results_start": 1, "shop": [{}, {}]}}'),
             ("shop_search", "c", 2, 31, 500, "oops")]
    responses = spark.createDataFrame(
        rows, "endpoint string, query string, page int, response_id long, status int, body string"
    ).selectExpr("*", "timestamp '2026-01-01 00:00:00' AS requested_at")
    out = str(tmp_path)
    got = {(r.query, r.page): (r.status, r.has_more) for r in
           paging.page_searches(spark, responses, paging.stored_service(responses), out + "/p").collect()}
    assert got == {("a", 1): (200, True), ("a", 2): (200, True), ("a", 3): (200, False),
                   ("b", 1): (200, False), ("c", 1): (200, True), ("c", 2): (500, False)}


def test_every_page_is_walked_by_its_latest_answer(spark, tmp_path):
    # Made-up service answers for the test: 23 pages, each with an older failure.
    body = '{{"page": {p}, "pageCount": 23, "Items": [{{"Item": {{}}}}]}}'
    rows = [("item_search", "a", p, 100 * good + p, 200 if good else 500, body.format(p=p), good)
            for p in range(1, 24) for good in (1, 0)]
    responses = spark.createDataFrame(
        rows, "endpoint string, query string, page int, response_id long, status int, body string, requested_at int")
    pages = paging.page_searches(spark, responses, paging.stored_service(responses), str(tmp_path / "pages")).collect()
    assert sorted((r.page, r.response_id) for r in pages) == [(p, 100 + p) for p in range(1, 24)]
