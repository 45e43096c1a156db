import hashlib
import random
import re

from rows import odd_documents, prose, stored

from tidewater.llm.decontamination import find_benchmark_passages
from tidewater.llm.jobs import benchmark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def by_hand(texts, items):
    """(words, hit words, item ids) of each text, comparing every window."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        out.append((len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def test_stored_documents(spark, base):
    docs, items = stored(base, "documents", "doc_id", "text"), stored(base, "benchmark", "item_id", "text")
    want = {}
    for (doc, _), (n, hit, found) in zip(docs, by_hand([t for _, t in docs], items)):
        want[doc] = (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
    rows = benchmark_contamination(spark, base).collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == want
    assert any(hit for _, hit, *_ in want.values())


def test_planted_windows_and_odd_rows(spark):
    rng = random.Random(3)
    items = [(i, " ".join(prose(rng, n))) for i, n in enumerate([30, 10, 9, 5, 4, 1, 12, 25])]
    items += [(20, None), (21, ""), (22, "..."), (0, items[0][1]), (23, items[0][1]), (24, "same same " * 9), (None, items[1][1])]
    texts = []
    for _ in range(60):
        words = prose(rng, rng.randint(0, 60))
        own = rng.choice(items[:8])[1].split()
        a = rng.randint(0, len(own) - 1)
        at = rng.randint(0, len(words))
        texts.append(", ".join(words[:at] + [w.upper() for w in own[a:a + rng.randint(1, 20)]] + words[at:]))
    docs = odd_documents(spark, texts)
    benchmark = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, length int")
    got = find_benchmark_passages(docs, benchmark).collect()
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    want = [(doc, *found) for (doc, _), found in zip(rows, by_hand([t for _, t in rows], items))]
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
