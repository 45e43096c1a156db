import random
import re

import pytest
from rows import odd_documents, prose, stored

from tidewater.llm.jaccard import link_near_copies
from tidewater.llm.jobs import near_copy_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def by_hand(docs):
    """Components by comparing all pairs that share a shingle."""
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, own in enumerate(sets):
        for s in own:
            holders.setdefault(s, []).append(i)
    for i, own in enumerate(sets):
        for j in {j for s in own for j in holders[s] if j < i}:
            both = len(own & sets[j])
            if 100 * both >= 75 * (len(own) + len(sets[j]) - both):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return sorted(((doc, len(sets[i]), smallest.get(find(i))) for i, (doc, _) in enumerate(docs)), key=repr)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_stored_documents(spark, base):
    assert rows_of(near_copy_components(spark, base)) == by_hand(stored(base, "documents", "doc_id", "text"))


def changed(rng, words, count):
    out = list(words)
    for _ in range(count):
        at = rng.randrange(len(out))
        out[at:at + 1] = rng.choice(([], prose(rng, 1), prose(rng, 2)))
    return out


@pytest.mark.parametrize("length", [6, 12, 40, 150, 900])
def test_near_copies_around_the_threshold(spark, length):
    rng = random.Random(length)
    line, texts = prose(rng, 12), []
    for _ in range(12):
        words = prose(rng, length)
        texts += [changed(rng, words, rng.randint(0, max(1, length // 30))) for _ in range(8)]
        words = prose(rng, length)
        for _ in range(6):  # chains: each a copy of the one before
            words = changed(rng, words, max(1, length // 40))
            texts.append(words)
        texts.append(prose(rng, length) + line)
    docs = odd_documents(spark, [" ".join(t) for t in texts])
    assert rows_of(link_near_copies(docs)) == by_hand([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(5)
    words = prose(rng, 300)
    docs = [(i, " ".join(changed(rng, words, 2))) for i in range(10, 900)] + [(i, "same words in here") for i in range(900, 1500)]
    rows = link_near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in rows} == {10, 900}


def test_empty_table_and_low_thresholds(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert link_near_copies(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        link_near_copies(docs, percent=50)
