import random

from pyspark.sql import functions as F
from rows import odd_documents

from tidewater.llm.fingerprints import BLOCK, PrefixHashes, fingerprint, fingerprint_of, likeness, likeness_of


def _text(rng, length):
    return "".join(rng.choices("abcdefgh ijk\x00\U0001f600é", k=length))


def test_spans_and_extensions_equal_a_comparison_of_characters():
    rng = random.Random(1)
    text = _text(rng, 3 * BLOCK)
    other = text[7:2 * BLOCK] + "!" + text[2 * BLOCK + 1:]
    one, two = PrefixHashes(text), PrefixHashes(other)
    assert one.common_extension(7, two, 0) == 2 * BLOCK - 7
    assert one.common_extension(2 * BLOCK + 1, two, 2 * BLOCK - 6) == BLOCK - 1
    short = PrefixHashes("abababba")
    for i in range(9):
        for j in range(i, 9):
            for k in range(9 - (j - i)):
                same = "abababba"[i:j] == "abababba"[k:k + j - i]
                assert (short.span(i, j) == short.span(k, k + j - i)) == same


def test_likeness_follows_the_shared_part():
    rng = random.Random(2)
    for length in (40, 900, 3 * BLOCK):
        halves, others, cut = [], [], []
        for _ in range(40):
            text, other = _text(rng, length), _text(rng, length)
            mark = fingerprint_of(text)
            halves.append(likeness_of(mark, fingerprint_of(text[:length - length // 2] + other[:length // 2])))
            others.append(likeness_of(mark, fingerprint_of(other)))
            cut.append(likeness_of(mark, fingerprint_of("new words " + text)))
            assert likeness_of(mark, fingerprint_of(text)) == 1
        assert 0.4 < sum(halves) / 40 < 0.6 and min(halves) > max(others) and max(others) < 0.1
        assert length < 100 or sum(cut) / 40 > 0.75


def test_odd_rows(spark):
    marked = odd_documents(spark, ["one", "x" * 5000]).withColumn("mark", fingerprint(F.col("text")))
    by_text = {}
    for row in marked.collect():
        by_text.setdefault(row["text"] or "", set()).add(row["mark"])
    assert all(len(marks) == 1 for marks in by_text.values())
    assert len({m for marks in by_text.values() for m in marks}) == len(by_text)
    pairs = marked.alias("a").join(marked.alias("b"), F.col("a.source") == F.col("b.source"))
    assert pairs.where(~likeness(F.col("a.mark"), F.col("b.mark")).between(0, 1)).isEmpty()
    assert marked.limit(0).collect() == []
