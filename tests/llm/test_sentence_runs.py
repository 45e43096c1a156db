import random
import re

from rows import odd_documents, prose

from tidewater.llm.sentence_runs import remove_repeated_passages, repeated_passages


def by_hand(docs):
    """Bytes of each document that a repeated run of three sentences covers, its first place left out."""
    runs = {}
    for doc, text in docs:
        data, sentences = (text or "").encode(), []
        for part in re.finditer(rb"(?:[^.!?\n]|[.!?](?=[^ \t\r\n]))*(?:[.!?\n]|$)", data):
            words = [(m.start() + part.start(), m.end() + part.start()) for m in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", part[0])]
            if words:
                sentences.append(words)
        for i in range(len(sentences) - 2):
            words = [w for s in sentences[i:i + 3] for w in s]
            key = tuple(tuple(data[a:b].lower() for a, b in s) for s in sentences[i:i + 3])
            if len(words) >= 10:
                runs.setdefault(key, set()).add((doc is not None, doc or 0, words[0][0], words[-1][1]))
    return {(doc, i) for places in runs.values() for _, doc, a, b in sorted(places)[1:] for i in range(a, b)}


def standing_before(docs):
    """Bytes of each document in ten words in a row that stand at an earlier place."""
    seen, out = set(), set()
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        data = (text or "").encode()
        words = [(m.start(), m.end(), m[0].lower()) for m in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", data)]
        for i in range(len(words) - 9):
            key = tuple(w[2] for w in words[i:i + 10])
            if key in seen:
                out |= {(doc or 0, b) for b in range(words[i][0], words[i + 9][1])}
            seen.add(key)
    return out


def test_planted_passages_and_odd_rows(spark):
    rng = random.Random(8)

    def text(count):
        return "".join(" ".join(prose(rng, rng.randint(1, 9))).capitalize() + rng.choice([". ", "!\n", "? ", "\n", ".x "])
                       for _ in range(count))

    passages = [text(12) for _ in range(5)]
    texts = [text(rng.randint(0, 9)) + (rng.choice(passages) if i % 2 else "") + text(3) for i in range(80)]
    docs = odd_documents(spark, texts)
    rows = repeated_passages(docs).collect()
    got = {(r["doc_id"] or 0, i) for r in rows for i in range(r["start"], r["end"])}
    known = [(r["doc_id"], r["text"]) for r in docs.collect()]
    want = by_hand(known)
    assert want and want <= got and got == standing_before(known)
    assert all(r["first_doc_id"] <= r["doc_id"] for r in rows)
    assert repeated_passages(docs.limit(0)).collect() == []


def test_passages_are_cut_out_wherever_they_begin_and_end(spark):
    rng = random.Random(9)
    words = [" ".join(prose(rng, 40)) for _ in range(12)]
    one, lines, short = words[0], words[1].replace(" ", "\n"), " ".join(words[2].split()[:12]) + "."
    common = " ".join(words[3].split()[:12])
    texts = [
        (1, f"{words[4]}. {one}. {words[5]}", None), (2, f"{words[6]} {one}, {words[7]}", f"{words[6]} {words[7]}"),
        (3, lines, None), (4, lines.upper(), ""), (5, short, None), (6, short, ""), (6, short, ""),
        (7, f"{words[8]} {common} {words[9]}", None), (8, f"{words[10]} {common} {words[11]}", None),
        (9, None, None), (10, "", None), (11, "few words", None), (12, "few words", None)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    rows = remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"], r["kept"] or "") for r in rows) == sorted(
        (i, (text if left is None else left) or "") for i, text, left in texts)
    assert all(r["n_bytes"] - r["n_removed"] == len((r["kept"] or "").encode()) for r in rows)


def test_of_equal_rows_one_stays(spark):
    text = " ".join(prose(random.Random(10), 50))
    docs = spark.createDataFrame([(1, text)] * 3 + [(None, text + " end")] * 2, "doc_id long, text string")
    assert sorted(r["kept"] for r in remove_repeated_passages(docs).collect()) == ["", "", "", "", text + " end"]


def test_texts_without_repeats_stay_whole(spark):
    texts = [" ".join(prose(random.Random(seed), 50)) for seed in (11, 12)]
    rows = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["kept"], r["n_removed"]) for r in rows) == [(i, text, 0) for i, text in enumerate(texts)]
