import re

import pytest
from rows import odd_documents, stored

from tidewater.llm.jobs import source_mix
from tidewater.llm.mixing import mix_sources, source_targets


def expected_targets(sizes: dict) -> dict:
    """Share by weight, cut at three times the size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    limit = {s: 3 * n for s, n in sizes.items()}
    total, full = sum(sizes.values()), set()
    while True:
        open_ = [s for s in names if s not in full]
        level = (total - sum(limit[s] for s in full)) / sum(weights[s] for s in open_) if open_ else 0
        over = {s for s in open_ if level * weights[s] > limit[s]}
        if not over:
            return {s: float(limit[s]) if s in full else level * weights[s] for s in names}
        full |= over


def check(rows, texts):
    sizes = {}
    for _, text, source in texts:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets, taken, most = expected_targets(sizes), dict.fromkeys(sizes, 0), dict.fromkeys(sizes, 0)
    assert len(rows) == len(texts)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert r["taken"] == r["size"] * r["copies"] and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["taken"]
        most[r["source"]] = max(most[r["source"]], r["size"])
    for source, words in taken.items():
        assert abs(words - targets[source]) <= most[source] + 1
    assert sum(taken.values()) >= sum(sizes.values())
    assert sum(taken.values()) - max(most.values()) < sum(sizes.values())


def test_stored_documents_reach_their_targets(spark, base):
    rows = source_mix(spark, base).collect()
    check(rows, stored(base, "documents", "doc_id", "text", "source"))
    again = source_mix(spark, base).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in rows) == sorted((r["doc_id"], r["taken"]) for r in again)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs).collect()
    texts = [(r["doc_id"], r["text"], r["source"]) for r in docs.collect()]
    assert len(rows) == len(texts)
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in texts)
    assert sorted(r["size"] for r in rows) == sizes
    assert all(r["taken"] <= 3 * r["size"] for r in rows)


def test_equal_sources_share_all_words(spark):
    sizes = {name: 100 for name in "abcd"}
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    targets = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert targets == pytest.approx(expected_targets(sizes)) and sum(targets.values()) == pytest.approx(400)


def test_one_pass_takes_everything_once(spark):
    docs = spark.createDataFrame([(i, "w " * (i + 1), "ab"[i % 2]) for i in range(20)], "doc_id long, text string, source string")
    assert {r["copies"] for r in mix_sources(docs, passes=1).collect()} == {1}


@pytest.mark.parametrize("text", [None, "  "])
def test_without_words_nothing_is_taken(spark, text):
    docs = spark.createDataFrame([(1, text, "a"), (2, text, None)], "doc_id long, text string, source string")
    assert [r["taken"] for r in mix_sources(docs).collect()] == [0, 0]
    assert mix_sources(docs.limit(0)).collect() == []
