"""Find benchmark passages in training documents by winnowing.

Both sides are reduced to fingerprints: of all word k-grams, those whose hash
is the smallest of some ``window - k + 1`` neighbours.  Any run of ``window``
words picks the same fingerprints wherever it stands, so every shared run of
that length shares one.  Documents keep only the fingerprints that the
benchmark may hold, according to a bitmap of fixed size; the windows around
them are then joined with the benchmark's windows word by word, which makes the
result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint

from .tables import BITMAP_BITS, every_salt, hash_bitmap, in_batches, may_contain, salted, texts_of
from .words import ALPHANUMERIC, Words, sequences, signed, slices

WINDOW = 10
GRAM = 5
SALTS = 16


def _fingerprints(hashes: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-grams and which of them are the smallest of some run of neighbours."""
    grams, whole = sequences(hashes, first, gram)
    grams = np.where(whole, grams, np.uint64(2**64 - 1))
    span = window - gram + 1
    if len(grams) < span:
        return grams, whole
    lowest = np.lib.stride_tricks.sliding_window_view(grams, span).min(axis=1)
    edge = np.zeros(span - 1, np.uint64)
    picked = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, lowest, edge]), span).max(axis=1)
    return grams, whole & (picked == grams)


def _joined(words: Words, start: int, length: int) -> bytes:
    """The words from ``start`` on, lower-cased, with one space between them."""
    run = words.data[words.starts[start]:words.ends[start + length - 1]].tobytes()
    return b" ".join(run.translate(_CLEAN).split())


_CLEAN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if ALPHANUMERIC[b] else 0x20 for b in range(256))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Every window of every item: item_id, length (words), content, prints.

    An item with fewer words than ``window`` is one window.  ``prints`` are the
    fingerprints that a document holding the window has in it; a short item's
    is the hash of its whole sequence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), ALPHANUMERIC)
            hashes = words.hashes()
            grams, picked = _fingerprints(hashes, words.first, window, gram)
            items, rows = batch.column("item_id").to_pylist(), []
            for row, item in enumerate(items):
                start, end = int(words.first[row]), int(words.first[row + 1])
                length = min(window, end - start)
                for at in range(start, end - length + 1) if length else ():
                    if length < window:
                        prints = sequences(hashes[at:at + length], np.array([0, length]), length)[0][:1]
                    else:
                        own = grams[at:at + window - gram + 1]
                        prints = own[own == own.min()][:1]
                    rows.append((item, length, _joined(words, at, length).decode("utf-8", "replace"),
                                 signed(prints).tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ([], [], [], []),
                (pa.string(), pa.int32(), pa.string(), pa.list_(pa.int64())))], ["item_id", "length", "content", "prints"])

    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return in_batches(texts, run, "item_id string, length int, content string, prints array<long>")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM,
                            bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Words of each document that belong to a benchmark window, and the items found.

    Returns one row per input row: doc_id, n_words, n_hit (words inside any
    occurrence of a window), items (sorted ids, as text, of the items with an
    occurring window).

    NULL, empty and wordless texts have no words and hold nothing; such items
    have no window.  Rows that repeat an id are judged one by one.  Items may
    repeat; a NULL item_id marks words but names no item.
    """
    spark = docs.sparkSession
    windows = reliable_checkpoint(benchmark_windows(benchmark, window, gram))
    short = sorted(r["length"] for r in windows.where(F.col("length") < window).select("length").distinct().collect())
    bitmap = spark.sparkContext.broadcast(hash_bitmap(windows.select(F.explode("prints")), bitmap_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), ALPHANUMERIC)
            hashes, first = words.hashes(), words.first
            grams, picked = _fingerprints(hashes, first, window, gram)
            text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
            near = np.zeros(len(hashes) + 1, np.int64)  # windows that hold a candidate fingerprint
            at = np.flatnonzero(picked)
            at = at[may_contain(bitmap.value, grams[at])]
            if len(at):
                np.add.at(near, np.maximum(at - (window - gram), first[text_of[at]]), 1)
                np.add.at(near, at + 1, -1)
            found = [(start, window) for start in np.flatnonzero(np.cumsum(near[:-1]) > 0)
                     if start + window <= first[text_of[start] + 1]]
            for length in short:
                runs, whole = sequences(hashes, first, length)
                hits = np.flatnonzero(whole)
                found += [(start, length) for start in hits[may_contain(bitmap.value, runs[hits])]]
            per_text: list[dict[str, list[int]]] = [{} for _ in range(batch.num_rows)]
            for start, length in found:
                row = text_of[start]
                content = _joined(words, start, length).decode("utf-8", "replace")
                per_text[row].setdefault(content, []).append(int(start - first[row]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(words.counts, pa.int64()),
                pa.array([[{"content": c, "starts": s} for c, s in one.items()] for one in per_text],
                         pa.list_(pa.struct([("content", pa.string()), ("starts", pa.list_(pa.int32()))])))],
                ["doc_id", "n_words", "near"])

    read = reliable_checkpoint(
        in_batches(texts_of(docs), candidates,
                   "doc_id long, n_words long, near array<struct<content:string,starts:array<int>>>")
        .withColumn("_row", F.monotonically_increasing_id()))
    # a passage may stand in a third of all documents, so both sides are salted
    known = (windows.groupBy("content", "length").agg(F.collect_set("item_id").alias("_items"))
             .withColumn("_salt", every_salt(SALTS)))
    hits = (read.select("_row", F.inline("near")).withColumn("_salt", salted("_row", SALTS))
            .join(known, ["content", "_salt"])
            .groupBy("_row").agg(F.collect_list(F.transform("starts", lambda s: F.struct(s.alias("start"), "length")))
                                 .alias("_spans"), F.collect_list("_items").alias("_items")))
    places = F.flatten(F.transform(F.flatten("_spans"), lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return (read.drop("near").join(hits, "_row", "left")
            .select("doc_id", "n_words", F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort(F.array_distinct(F.flatten("_items"))), F.array().cast("array<string>"))
                    .alias("items")))
