import random
from collections import Counter

import corpus_pipeline
from rows import prose

from tidewater.llm.mixing import mix_sources

COLUMNS = "doc_id long, text string, source string"


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_rows_without_an_id_or_with_a_shared_one_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(11)
    a, b, c, d, leaked = (" ".join(prose(rng, 60)) for _ in range(5))
    rows = [(1, a, "s"), (1, a, "s"), (1, b, "s"), (None, b, "s"), (None, c, "s"), (None, c, "t"), (None, d, None),
            (2, None, "s"), (2, None, "s"), (None, leaked, "s"), (1, leaked + " end of it", "s")]
    docs = spark.createDataFrame(rows, COLUMNS)

    kept = rows_of(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert Counter((i, text) for i, text, _ in kept.elements()) == Counter(
        [(1, a), (1, b), (None, c), (None, d), (2, None), (2, None), (1, leaked + " end of it")])

    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert rows_of(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == Counter(rows[:-2])


def test_the_mix_takes_as_many_words_as_planned(spark):
    rng = random.Random(12)
    rows = [(i % 7 or None, " ".join(prose(rng, rng.randint(1, 40))), "abc"[i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:9], COLUMNS)
    words = Counter()
    for (_, text, source), n in rows_of(corpus_pipeline.mix(spark, docs, "")).items():
        words[source] += n * len(text.split())
    for r in mix_sources(docs).select("source", "target").distinct().collect():
        assert abs(words[r["source"]] - r["target"]) <= 41
