import random
import zlib

import numpy as np
import pyarrow as pa
from rows import ODD_TEXTS, odd_documents, stored
from tokenizers import Tokenizer

from tidewater.llm import wavelet
from tidewater.llm.jobs import token_files, vocabulary_path
from tidewater.llm.tokens import WordEncoder, read_token_files, read_vocabulary, write_token_files


def expected(docs):
    """(doc_id, start, n_tokens, ids_crc32), encoding text by text."""
    tokenizer, start, out = Tokenizer.from_file(vocabulary_path()), 0, []
    for doc, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_stored_documents_come_back(spark, base):
    docs = sorted(stored(base, "documents", "doc_id", "text"))
    got = sorted(tuple(r) for r in token_files(spark, base).collect())
    assert got == expected(docs)


def test_odd_rows_in_small_files(spark, tmp_path):
    docs = odd_documents(spark)
    files = write_token_files(docs, read_vocabulary(vocabulary_path()), str(tmp_path), shard_tokens=50)
    got = sorted((tuple(r) for r in read_token_files(files).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r["doc_id"] for r in docs.collect()), key=lambda d: (d is not None, d))
    assert all(a[1] + a[2] == b[1] for a, b in zip(got, got[1:]))
    want = [(doc, n, crc) for doc, _, n, crc in expected([(r["doc_id"], r["text"]) for r in docs.collect()])]
    assert sorted((r[0], *r[2:]) for r in got if r[0] is not None) == sorted(w for w in want if w[0] is not None)
    assert sum(r["docs"] for r in files.collect()) == len(got)
    assert read_token_files(write_token_files(docs.limit(0), read_vocabulary(vocabulary_path()), str(tmp_path))).collect() == []


def test_words_are_encoded_like_whole_texts():
    tokenizer, encoder = Tokenizer.from_file(vocabulary_path()), WordEncoder(read_vocabulary(vocabulary_path()))
    assert encoder.by_word
    rng = random.Random(1)
    alphabet = "aBz'sTé́ \n  \x1c\x85ÀßİΣσ¼²5٣_-.<|>你\U0001f600ﬁ"
    texts = [*ODD_TEXTS, *("".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(3000))]
    ids, counts = encoder.encode(pa.array(texts))
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_wavelet_file_answers_queries():
    rng = np.random.default_rng(2)
    for size, top in ((0, 1), (1, 1), (513, 2), (3000, 49408), (2000, 1 << 20)):
        tokens = np.minimum(rng.geometric(0.01, size), top - 1).astype(np.uint32)
        if size:
            tokens[-1] = top - 1
        file = wavelet.WaveletFile(wavelet.encode(tokens, [None, 7], np.array([size // 2, size])))
        assert file.doc_ids == [None, 7] and file.tokens().tolist() == tokens.tolist()
        for i in rng.integers(0, size, 50) if size else ():
            token = int(tokens[i])
            assert file[int(i)] == token
            assert file.find(token) == np.flatnonzero(tokens == token).tolist()
            assert file.count(token, 5, int(i)) == int((tokens[5:i] == token).sum()) if i >= 5 else True
        assert file.count(1 << 21) == 0
