import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans.listing_fetch import fetch_listings, listing_failures

# made-up pages: one room each, named by its link
PAGE = '<div class="cassetteitem"><table><tr class="js-cassette_link"><td><a class="js-cassette_link_href" href="/r/{}">d</a></td></tr></table></div>'
DAYS = [dt.date(2026, 1, d) for d in (1, 2)]


def test_days_are_added_once_and_failures_recorded(spark, tmp_path):
    answers = [("a", DAYS[0], 200, PAGE.format(1) + PAGE.format(2), None), ("b", DAYS[0], 404, "gone", None),
               ("c", DAYS[0], 200, None, None), ("d", DAYS[0], None, None, "timed out"), ("e", DAYS[0], 200, "<p>none</p>", None),
               ("a", DAYS[1], 200, PAGE.format(3), None)]
    site = spark.createDataFrame(answers, "url string, day date, status int, html string, error string")
    asked, history = [], str(tmp_path / "history")

    def fetch(requests):
        asked.append(requests.count())
        return requests.join(site, ["url", "day"])

    first = site.where(F.col("day") == DAYS[0]).select("url", "day")
    for requests in (first.union(first), first, site.select("url", "day")):
        rooms = fetch_listings(requests, fetch, history).collect()
    assert asked == [5, 0, 1]
    assert sorted((r["url"], r["updated_on"], r["room_pos"], r["detail_url"][-4:]) for r in rooms) == [
        ("a", "2026/01/01", 0, "/r/1"), ("a", "2026/01/01", 1, "/r/2"), ("a", "2026/01/02", 0, "/r/3")]
    failures = {r["url"]: r["problem"] for r in listing_failures(spark, history).collect()}
    assert failures.keys() == {"b", "c", "d"} and failures["b"] == "status 404" and failures["d"] == "timed out"
