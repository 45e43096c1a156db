"""Find and remove passages that documents repeat, in whole sentences or cut anywhere.

Every few words in a row are compared with all others, and a stretch in which
they all stand somewhere before is a repeat if it is long enough to be a
passage.  The first occurrence, in the order of document ids, is never a repeat.

Only words in a row whose fingerprint occurs twice are compared.  A fingerprint
is the smallest of the short grams in them, so equal words have equal ones, and
neighbours mostly share theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import every_salt, hash_bitmap, in_batches, may_contain, salted, stored, texts_of
from .words import ALPHANUMERIC, Words, ragged, sequences, signed, slices

SENTENCES = 3
LEAST_WORDS = 10
LONG_WORDS = 30
GRAM = 5
SALTS = 16

_AFTER = re.compile(rb"[^\s0-9A-Za-z\x80-\xff]*\s*")  # a passage's closing marks and the space behind them


def _sentences(words: Words) -> np.ndarray:
    """The first word of every sentence.

    A sentence ends at a line end, or at ``.``, ``!`` or ``?`` before white space.
    """
    data = words.data
    stop = np.isin(data, np.frombuffer(b".!?", np.uint8))
    stop[:-1] &= np.isin(data[1:], np.frombuffer(b" \t\r\n", np.uint8))
    ended = np.concatenate([[0], np.cumsum(stop | (data == 10))])[words.starts]
    fresh = np.ones(len(ended), bool)
    fresh[1:] = ended[1:] != ended[:-1]
    fresh[words.first[:-1][words.counts > 0]] = True
    return np.flatnonzero(fresh)


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of every ``window`` words in a row; place and hash of their smallest gram."""
    hashes, gram = words.hashes(), min(GRAM, window)
    runs, whole = sequences(hashes, words.first, window)
    at = np.flatnonzero(whole)
    if not len(at):
        return at, runs[:0], at, runs[:0]
    grams = sequences(hashes, words.first, gram)[0]
    lowest = at + np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1)[at].argmin(axis=1)
    return at, runs[at], lowest, grams[lowest]


def _copies(texts: DataFrame) -> DataFrame:
    """One row per distinct row of ``texts``: row, equal (rows), first (doc_id and row of the text's first copy)."""
    rows = texts.groupBy("row", "doc_id", F.xxhash64("text").alias("digest")).agg(F.count("*").alias("equal"))
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("_n"))
    # a text may have very many copies, so both sides are salted
    shared = first.where("_n > 1").select("digest", "first", every_salt(SALTS).alias("_salt"))
    return stored(rows.withColumn("_salt", salted("row", SALTS)).join(shared, ["digest", "_salt"], "left").select(
        "row", "equal", F.coalesce("first", F.struct("doc_id", "row")).alias("first")))


def _known_windows(texts: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """For each distinct text, the places whose ``window`` words stand before: row, words, origins (document ids)."""
    spark = texts.sparkSession
    scanned = spark.sparkContext.broadcast(hash_bitmap(copies.where("row = first.row").select("row")))

    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy().view(np.uint64)
            yield from slices([batch.filter(pa.array(may_contain(scanned.value, rows)))])

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in first_copies(batches):
            _, _, place, gram = _windows(Words(batch.column("text"), ALPHANUMERIC), window)
            yield pa.RecordBatch.from_arrays([pa.array(signed(gram[np.unique(place, return_index=True)[1]]))], ["gram"])

    bitmap = spark.sparkContext.broadcast(hash_bitmap(
        in_batches(texts, prints, "gram long").groupBy("gram").agg(F.count("*").alias("_n")).where("_n > 1").select("gram")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in first_copies(batches):
            words = Words(batch.column("text"), ALPHANUMERIC)
            at, runs, _, gram = _windows(words, window)
            kept = may_contain(bitmap.value, gram)
            at, runs = at[kept], runs[kept]
            owner = np.searchsorted(words.first, at, side="right") - 1
            counts = np.bincount(owner, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), ragged(signed(runs), counts, pa.int64()),
                 ragged(at - words.first[owner], counts, pa.int32())], ["doc_id", "row", "runs", "words"])

    runs = (in_batches(texts, hashed, "doc_id long, row long, runs array<long>, words array<int>")
            .select("doc_id", "row", F.inline(F.arrays_zip("runs", "words"))).toDF("doc_id", "row", "run", "word"))
    first = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "row", "word")).alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").select("run", "_first"))
    again = runs.drop("doc_id").join(first, "run").where(
        (F.col("row") != F.col("_first.row")) | (F.col("word") != F.col("_first.word")))
    known = again.groupBy("row").agg(F.collect_list(F.struct("word", F.col("_first.doc_id").alias("origin"))).alias("known"))
    return stored(known.select("row", F.col("known.word").alias("words"), F.col("known.origin").alias("origins")))


def _stretches(words: Words, at: np.ndarray, window: int, sentences: int,
               long_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join known windows, ascending by first word, to passages: first word, end word, first window."""
    if not len(at):
        return at, at, at
    edge = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    start, end = at[edge], at[np.append(edge[1:], len(at)) - 1] + window
    owner = np.searchsorted(words.first, start, side="right") - 1
    heads = _sentences(words)
    held = np.searchsorted(np.append(heads[1:], len(words.starts)), end, side="right") - np.searchsorted(heads, start)
    enough = (held >= sentences) | (end - start >= long_words) | (end - start == words.counts[owner])
    return start[enough], end[enough], edge[enough]


def remove_repeated_passages(docs: DataFrame, sentences: int = SENTENCES, least_words: int = LEAST_WORDS,
                             long_words: int = LONG_WORDS) -> DataFrame:
    """Cut out of every document what repeats an earlier document or an earlier place.

    Returns one row per input row: doc_id, n_bytes, n_removed, passages (start,
    end, first_doc_id; in bytes of the UTF-8 text, from the first word to the
    last), kept (the remaining text; NULL stays NULL).

    A passage is a stretch of which every ``least_words`` words in a row stand
    before, compared without case or punctuation.  It must hold ``sentences``
    whole sentences or ``long_words`` words, or be the whole text.  Punctuation
    and white space behind a passage go with it.  ``first_doc_id`` is where its
    first words stand first.

    Rows are ordered by id, NULL first, and those that share an id by a hash of
    their texts.  Of rows that are equal in both, one counts as the first.
    """
    texts = texts_of(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    copies = _copies(texts)
    # stored again, which releases the shuffled windows before the texts are shuffled
    found = stored(copies.join(_known_windows(texts, copies, least_words), "row", "left"))
    # equal rows have the same row number and are told apart by counting them
    rows = (texts.join(found, "row").groupBy("row")
            .agg(*[F.first(name).alias(name) for name in ("doc_id", "text", "first", "words", "origins", "equal")])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("equal"))))
            .select("doc_id", "text", "words", "origins", F.col("first.doc_id").alias("first_doc_id"),
                    ((F.col("copy") > 1) | (F.col("row") != F.col("first.row"))).alias("copied")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), ALPHANUMERIC)
            ids, known = batch.column("first_doc_id").to_pylist(), batch.column("words")
            at = words.first[pc.list_parent_indices(known).to_numpy()] + pc.list_flatten(known).to_numpy()
            at, order = np.unique(at, return_index=True)
            origin = pc.list_flatten(batch.column("origins")).take(pa.array(order))
            found: list[list[list]] = [[] for _ in ids]
            for start, end, window in zip(*_stretches(words, at, least_words, sentences, long_words)):
                own = found[np.searchsorted(words.first, start, side="right") - 1]
                if own and start <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], end)
                else:
                    own.append([start, end, origin[int(window)].as_py()])
            copied = batch.column("copied").to_numpy(zero_copy_only=False)
            for row in np.flatnonzero(copied & (words.counts >= least_words)):
                found[row] = [[words.first[row], words.first[row + 1], ids[row]]]
            passages, removed, kept = [], [], []
            for row, (text, own) in enumerate(zip(batch.column("text").to_pylist(), found)):
                low, high = int(words.bounds[row]), int(words.bounds[row + 1])
                passages.append([{"start": int(words.starts[a]) - low, "end": int(words.ends[b - 1]) - low,
                                  "first_doc_id": origin_id} for a, b, origin_id in own])
                if own:
                    data, parts, done = words.data[low:high].tobytes(), [], 0
                    for passage in passages[-1]:
                        parts.append(data[done:passage["start"]])
                        done = _AFTER.match(data, passage["end"]).end()
                    left = b"".join([*parts, data[done:]])
                    removed.append(len(data) - len(left))
                    kept.append(left.decode())
                else:
                    removed.append(0)
                    kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()),
                 pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_doc_id", pa.int64())]))),
                 pa.array(kept, pa.string())], ["doc_id", "n_bytes", "n_removed", "passages", "kept"])

    return in_batches(rows, cut, "doc_id long, n_bytes long, n_removed long, "
                                 "passages array<struct<start:long,end:long,first_doc_id:long>>, kept string")


def repeated_passages(docs: DataFrame, sentences: int = SENTENCES, least_words: int = LEAST_WORDS,
                      long_words: int = LONG_WORDS) -> DataFrame:
    """The passages that ``remove_repeated_passages`` cuts out, one per row: doc_id, start, end, first_doc_id."""
    return remove_repeated_passages(docs, sentences, least_words, long_words).select("doc_id", F.inline("passages"))
