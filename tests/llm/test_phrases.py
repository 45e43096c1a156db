import re
from collections import Counter, defaultdict

import pytest
from rows import odd_documents, stored

from tidewater.llm import phrases
from tidewater.llm.phrases import mine_phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def _mined(rows, top=phrases.TOP):
    """The same result from counting every phrase of every length."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if a >= 100 and len(p) > 1}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and often[p[i:j]] <= a}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("edges", [phrases.RANGE_EDGES, 2000])
def test_phrases_equal_a_full_count(spark, base, edges, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_EDGES", edges)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert sorted(map(tuple, mine_phrases(docs).collect())) == _mined(stored(base, "documents", "lang", "text"))


def test_odd_rows(spark):
    texts = ["Red\tfox \x01 b\x0e c. red fox! " * 60, "red fox\x0bred fox, ß é \U0001f600 é " * 40, "b b b b b b b " * 70, "b\x0e c " * 150]
    docs = odd_documents(spark, texts).selectExpr("*", "source as lang")
    want = _mined([(r["lang"], r["text"]) for r in docs.collect()], 7)
    assert sorted(map(tuple, mine_phrases(docs, 7).collect())) == want and len(want) > 9
    assert mine_phrases(docs.limit(0)).collect() == []
