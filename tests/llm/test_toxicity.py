import numpy as np
import pytest
from rows import odd_documents, stored

from tidewater.llm.jobs import toxicity_scores
from tidewater.llm.toxicity import _passages, fit_toxicity, score_toxicity


def test_held_out_labels_are_predicted(spark, base):
    labels = dict(stored(base, "labels", "doc_id", "toxic"))
    rows = [r for r in toxicity_scores(spark, base).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic = [r["score"] for r in rows if labels[r["doc_id"]] == 1]
    clean = [r["score"] for r in rows if labels[r["doc_id"]] == 0]
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in rows]) >= 0.95
    assert np.mean([a > b for a in toxic for b in clean]) >= 0.95


def test_passages_are_the_highest_runs():
    scores = np.array([-1, 2, -1, 3, -5, 4, -1, -1, 2, 5.0])
    owner = np.array([0, 0, 0, 0, 0, 0, 0, 0, 1, 1])
    starts, ends, sums = _passages(scores, owner, 1.0)
    assert list(zip(starts.tolist(), ends.tolist(), sums.tolist())) == [(1, 4, 4.0), (5, 6, 4.0), (8, 10, 7.0)]


def test_odd_rows_and_missing_classes(spark):
    docs = odd_documents(spark, ["you foul wretch " * 4, "a calm and sunny day " * 4] * 20)
    labels = spark.createDataFrame([(17 + i, 1 - i % 2) for i in range(40)] + [(1, None), (999, 1)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    by_id = {r["doc_id"]: r for r in scored}
    assert by_id[17]["score"] > by_id[18]["score"] == pytest.approx(by_id[0]["score"], abs=0.2)
    assert by_id[17]["passages"] and not by_id[0]["passages"]
    model = fit_toxicity(docs, labels.limit(0))
    assert len({round(r["score"], 9) for r in score_toxicity(docs, model).collect()}) == 1
    assert score_toxicity(docs.limit(0), model).collect() == []
