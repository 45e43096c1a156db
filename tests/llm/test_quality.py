import numpy as np
from rows import odd_documents, stored

from tidewater.llm.jobs import quality_scores
from tidewater.llm.quality import _beliefs, score_quality


def test_scores_agree_with_labels_never_seen(spark, base):
    labels = dict(stored(base, "labels", "doc_id", "quality"))
    rows = [r for r in quality_scores(spark, base).collect() if r["doc_id"] in labels]
    good = [r["quality"] for r in rows if labels[r["doc_id"]] == 1]
    poor = [r["quality"] for r in rows if labels[r["doc_id"]] == 0]
    assert np.mean([a > b for a in good for b in poor]) >= 0.9
    assert np.mean([r["keep"] for r in rows if labels[r["doc_id"]] == 1]) >= 0.95


def test_beliefs_follow_the_reliable_rules():
    rng = np.random.default_rng(0)
    truth = rng.random(20000) < 0.7
    votes = np.stack([np.where(rng.random(20000) < right, truth, ~truth) for right in (0.95, 0.9, 0.9, 0.55)], 1).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    belief = _beliefs(patterns, counts.astype(float))[place.ravel()]
    assert np.mean((belief > 0.5) == truth) > 0.93


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = score_quality(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["quality"] <= 1 for r in rows)
    assert score_quality(docs.limit(0)).collect() == []
