from tidewater.sources.http import fetch, fetch_into_store


def test_fetch_store_skips_stored_urls_and_reports_failures(spark, tmp_path):
    # Made-up URLs for the test; one of them makes the transport fail every time.
    urls = spark.createDataFrame([("https://a.example.jp/x",), ("https://a.example.jp/y?q=1",),
                                  ("https://b.example.jp/fail",), ("https://a.example.jp/x",)], "url string")
    store = str(tmp_path / "store")

    def make_client():
        def get(url, timeout):
            if "fail" in url:
                raise ConnectionError("refused")
            return (404 if url.endswith("y?q=1&k=v") else 200), "body:" + url
        return get

    first = {r.url: r for r in fetch_into_store(spark, urls, store, make_client, params={"k": "v"},
                                                retries=1, backoff=0.0).collect()}
    assert set(first) == {"https://a.example.jp/x", "https://a.example.jp/y?q=1", "https://b.example.jp/fail"}
    assert first["https://a.example.jp/x"].status == 200
    assert first["https://a.example.jp/x"].body == "body:https://a.example.jp/x?k=v"
    assert first["https://a.example.jp/y?q=1"].status == 404
    failed = first["https://b.example.jp/fail"]
    assert failed.status is None and failed.body is None and "refused" in failed.error
    again = fetch_into_store(spark, urls, store, make_client, params={"k": "v"}, retries=0, backoff=0.0)
    assert again.count() == 3
    # answered URLs are not fetched again; the failed one is tried again
    calls = {r.url: r["count"] for r in spark.read.parquet(store).groupBy("url").count().collect()}
    assert calls == {"https://a.example.jp/x": 1, "https://a.example.jp/y?q=1": 1, "https://b.example.jp/fail": 2}
    # other parameters ask for another page
    other = {r.url: r.body for r in fetch_into_store(spark, urls, store, make_client, params={"k": "w"},
                                                     retries=0, backoff=0.0).collect()}
    assert other["https://a.example.jp/x"] == "body:https://a.example.jp/x?k=w"


def test_one_host_is_called_from_several_tasks(spark):
    # Made-up URLs for the test, all of one host.
    urls = spark.range(64).selectExpr("concat('https://a.example.jp/', id) AS url")

    def make_client():
        from pyspark import TaskContext
        return lambda url, timeout: (200, str(TaskContext.get().partitionId()))

    answers = fetch(urls, make_client).collect()
    assert len(answers) == 64
    assert len({r.body for r in answers}) > 1
