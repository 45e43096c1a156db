import pytest

from compare import assert_same, rows_of
from tidewater.plans import social as S

CASES = [
    ("social_home_timeline", S.SOCIAL_HOME_TIMELINE_SQL),
    ("first_followed_created", S.FIRST_FOLLOWED_CREATED_SQL),
    ("follower_counts", S.FOLLOWER_COUNTS_SQL),
    ("author_daily_post_counts", S.AUTHOR_DAILY_POST_COUNTS_SQL),
    ("trending_hashtags", S.TRENDING_HASHTAGS_SQL),
    ("json_path", S.JSON_PATH_SQL),
    ("key_filter", S.KEY_FILTER_SQL),
    ("json_sink", S.JSON_SINK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_social_jobs_match_sql(spark, base, name, sql):
    assert_same(getattr(S, name)(spark, base), base, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_social_jobs_on_odd_rows(spark, odd_base, name, sql):
    assert_same(getattr(S, name)(spark, odd_base), odd_base, sql)


def test_daily_posters_within_two_percent(spark, base):
    from compare import sql_rows
    exact = {r[0]: (r[1], r[2]) for r in sql_rows(
        base, "SELECT CAST(posted_at AS DATE), count(DISTINCT author_id), count(DISTINCT post_id) FROM posts GROUP BY 1")}
    got = {r.day: r for r in S.daily_posters_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for day, (authors, posts) in exact.items():
        assert abs(got[day].n_authors - authors) <= 0.02 * authors
        assert got[day].n_posts == posts


def test_screen_names_match_by_simple_case_folding(spark, tmp_path):
    # Made-up names for the test; a capital sigma at the end of a word folds like any other.
    rows = [(1, "ΑΣ"), (2, "ασ"), (3, " ασ"), (4, "Abc"), (5, None), (6, "\u017fun"), (7, "\u00b5m"), (8, "\u1e9e")]
    users = spark.createDataFrame(rows, "user_id long, screen_name string")
    users.write.parquet(str(tmp_path / "social_users.parquet"))
    found = S.key_filter(spark, str(tmp_path), ["ΑΣ", "aBC", "nobody", "SUN", "\u03bcM", "ss"])
    assert sorted(r.user_id for r in found.collect()) == [1, 2, 4, 6, 7]
