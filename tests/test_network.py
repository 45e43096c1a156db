import numpy as np
import pytest

from compare import assert_same, rows_of
from tidewater.operators.graph import chain_ends, two_step_counts
from tidewater.plans import network as N
from tidewater.plans import rooms as R

CASES = [(N.reply_threads, N.REPLY_THREADS_SQL), (N.follow_suggestions, N.FOLLOW_SUGGESTIONS_SQL),
         (R.listing_turnover, R.LISTING_TURNOVER_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, base, job, sql):
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_on_odd_rows(spark, odd_base, job, sql):
    assert_same(job(spark, odd_base), odd_base, sql)


def test_chains_and_circles(spark):
    # a chain of 300 nodes, a circle of three with a tail of 20, and a circle of two
    links = [(i, i - 1) for i in range(1, 300)] + [(1000, 1001), (1001, 1002), (1002, 1000)]
    links += [(1003 + i, 1002 + i) for i in range(20)] + [(2000, 2001), (2001, 2000)]
    ends = {r[0]: (r[1], r[2]) for r in chain_ends(spark.createDataFrame(links, "node long, next long")).collect()}
    assert ends == {a: (0, a) if a < 300 else (None, None) for a, _ in links}
    assert chain_ends(spark.createDataFrame([], "node long, next long")).isEmpty()


def test_popular_node_is_split(spark):
    edges = [(i, 0) for i in range(1, 401)] + [(0, i) for i in range(301, 501)] + [(1, 2), (2, 350)]
    df = spark.createDataFrame(edges, "source long, target long")
    want = {}
    for a, b in edges:
        want.setdefault((a, b), [0, False])[1] = True
        for c, d in edges:
            if b == c:
                want.setdefault((a, d), [0, False])[0] += 1
    for size in (1000, 10**6):
        assert {(r[0], r[1]): [r[2], r[3]] for r in two_step_counts(df, size).collect()} == want


def test_turnover_of_rooms_with_gaps(spark, tmp_path):
    rows = [("2026/01/01", "a"), ("2026/01/01", "a"), ("2026/01/01", "b"), ("2026/01/05", "b"), ("2026/01/09", "a"),
            ("2026/01/09", "c"), ("2026/01/09", None)]
    spark.createDataFrame(rows, "updated_on string, detail_url string").write.parquet(str(tmp_path / "room_history.parquet"))
    got = [r[1:] for r in rows_of(R.listing_turnover(spark, str(tmp_path)))]
    assert got == [(2, 2, 0, 0), (1, 0, 0, 1), (2, 1, 1, 1)]


def exact_influence(links):
    nodes = sorted({n for link in links for n in link if n is not None})
    at = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in {(a, b) for a, b in links if a != b and None not in (a, b)}:
        step[at[b], at[a]] = 1
    given = step.sum(axis=0)
    step = np.where(given > 0, step / np.maximum(given, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))))


def test_influence_solves_its_equations(spark, odd_base, tmp_path):
    # a popular account, a chain, a circle, an account that follows only itself, repeated and missing ids
    made = [(i, 0) for i in range(1, 90)] + [(i, i + 1) for i in range(100, 130)] + [(200, 201), (201, 200), (0, 200), (300, 300), (1, 0), (None, 5), (6, None)]
    spark.createDataFrame(made, "user_id long, followed_id long").write.parquet(str(tmp_path / "follows.parquet"))
    stored = [tuple(r) for r in spark.read.parquet(f"{odd_base}/follows.parquet").select("user_id", "followed_id").collect()]
    for folder, links in ((str(tmp_path), made), (odd_base, stored)):
        got, want = dict(map(tuple, N.account_influence(spark, folder).collect())), exact_influence(links)
        assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
        assert all(got[n] == pytest.approx(want[n], rel=1e-3) for n in want)


def test_rent_estimates_equal_a_fit_with_a_constant_per_layout(spark, odd_base):
    import re
    rows = spark.read.parquet(f"{odd_base}/room_history.parquet").toPandas()
    latest = {}
    for r in rows.itertuples():  # dates are written year first, so they sort as text
        if r.detail_url not in latest or r.updated_on >= latest[r.detail_url].updated_on:
            latest[r.detail_url] = r
    number = lambda pattern, text: float(re.search(pattern, text)[1])
    want = {}
    for url, r in latest.items():
        if None not in (r.rent, r.admin_fee, r.area, r.building_age, r.station_walk):
            want[url] = (r.layout, round(number("(.+)万円", r.rent) * 10000 + (0 if r.admin_fee == "-" else number("(.+)円", r.admin_fee))),
                         number("(.+)m2", r.area), 0 if r.building_age == "新築" else number("築(.+)年", r.building_age),
                         number("歩([0-9]+)分", r.station_walk))
    layouts = sorted({w[0] or "" for w in want.values()})
    features = np.array([[*w[2:], *[(w[0] or "") == name for name in layouts]] for w in want.values()], float)
    costs = np.array([w[1] for w in want.values()], float)
    fitted = features @ np.linalg.lstsq(features, costs, rcond=None)[0]
    got = {r[0]: tuple(r[1:]) for r in R.room_rent_estimates(spark, odd_base).collect()}
    assert got.keys() == want.keys()
    for url, expected in zip(want, fitted):
        assert got[url][:2] == want[url][:2] and got[url][2] == pytest.approx(expected, rel=1e-6)
