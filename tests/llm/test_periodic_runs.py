import random

from rows import ODD_TEXTS, odd_documents

from tidewater.llm.periodic_runs import find_periodic_runs, periodic_runs


def _by_all_lags(words):
    """Every run, from comparing the words at every lag; smaller periods win."""
    runs = {}
    for lag in range(1, len(words) // 3 + 1):
        i = lag
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            length = i - start + lag
            if i > start and length >= max(24, 3 * lag):
                whole = words[start - lag:i]
                if not any(whole[p:] == whole[:-p] for p in range(1, lag)):
                    runs[start - lag, lag] = length
            i += 1
    return [(start, length, lag) for (start, lag), length in sorted(runs.items())]


def test_runs_equal_a_comparison_at_every_lag():
    rng = random.Random(5)
    for _ in range(400):
        words = []
        while len(words) < rng.choice([30, 120, 400]):
            unit = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 5, 17, 40]))]
            words += (unit * rng.choice([1, 1, 3, 9]))[:rng.randrange(1, 200)]
        assert periodic_runs(words) == _by_all_lags(words)


def test_long_period_of_blocks_that_occur_twice_in_it():
    rng = random.Random(6)
    a, b = ([b"%d" % rng.randrange(9) for _ in range(20)] for _ in range(2))
    unit = a + a + a + b + b + b + a + b  # every pair of neighbouring blocks occurs twice
    assert _by_all_lags(unit * 4) == periodic_runs(unit * 4) != []


def test_odd_rows(spark):
    docs = odd_documents(spark, ["a b " * 12, "x " + "p q r " * 9 + "y"])
    rows = {r["doc_id"]: r for r in find_periodic_runs(docs).collect()}
    assert find_periodic_runs(docs).count() == docs.count()
    assert find_periodic_runs(docs.limit(0)).collect() == []
    assert rows[0]["collapsed"] == "" and rows[0]["runs"] == [] and rows[0]["n_words"] == 0
    assert [tuple(r) for r in rows[10]["runs"]] == [(0, 3000, 1)] and rows[10]["collapsed"] == "same"
    n = len(ODD_TEXTS)
    assert [tuple(r) for r in rows[n]["runs"]] == [(0, 24, 2)] and rows[n]["collapsed"] == "a b"
    assert [tuple(r) for r in rows[n + 1]["runs"]] == [(1, 27, 3)] and rows[n + 1]["collapsed"] == "x p q r y"
