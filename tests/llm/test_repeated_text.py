import hashlib
import random

from rows import odd_documents, prose, stored

from tidewater.llm.jobs import repeated_text
from tidewater.llm.repeated_text import remove_repeated_text


def by_hand(docs):
    """Compare all 400-byte strings."""
    texts, seen = [(text or "").encode() for _, text in docs], {}
    for text in texts:
        for i in range(len(text) - 399):
            key = hashlib.blake2b(text[i:i + 400], digest_size=12).digest()
            seen[key] = seen.get(key, 0) + 1
    out = []
    for (doc, _), text in zip(docs, texts):
        cut = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[hashlib.blake2b(text[i:i + 400], digest_size=12).digest()] > 1:
                cut[i:i + 400] = b"\1" * 400
        kept = bytes(b for b, c in zip(text, cut) if not c)
        out.append((doc, len(text), sum(cut), len([r for r in bytes(cut).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_stored_documents(spark, small_base):
    assert rows_of(repeated_text(spark, small_base)) == by_hand(stored(small_base, "documents", "doc_id", "text"))


def test_planted_strings_around_the_threshold(spark):
    rng = random.Random(9)
    passages = [" ".join(prose(rng, 200)) for _ in range(6)]
    texts = []
    for i in range(60):
        own, passage = [" ".join(prose(rng, rng.randint(0, 150))) for _ in range(2)], rng.choice(passages)
        at = rng.randint(0, 300)
        texts.append(own[0] + "é" * (i % 3) + passage[at:at + rng.choice([398, 399, 400, 401, 420, 600])] + own[1])
    texts += [passages[0][:399], passages[1][:400], passages[1][:400], "ab" * 300, "c" * 401, "d" * 400]
    docs = odd_documents(spark, texts)
    frame = remove_repeated_text(docs)
    got = sorted(((*r[:4], hashlib.sha256(r["kept"]).hexdigest()) for r in frame.collect()), key=repr)
    assert got == by_hand([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert remove_repeated_text(docs.limit(0)).collect() == []
