"""Phrases whose words stand together more often than chance would put them.

The words of a language form a weighted de Bruijn graph: every run of five words
is an edge, labelled with how often it occurs, between its first and its last
four.  Near the end of a piece of text no full edge starts; shorter edges make up
for that.  A shorter phrase occurs as often as all edges that start with it, so
one count per edge gives the counts of phrases of every length.  Where all that
passes a phrase flows on through one longer phrase, the path is unary and only
the longer phrase is kept.

Edges are dealt out by text order, in ranges cut from a sample.  A frequent word
or word pair then spans several ranges, and equal edges meet in one.  Edges travel
packed, many to a row.  Each range counts its phrases alone; only those that cross
into a neighbouring range are added up afterwards.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.topk import top_k_per_group
from tidewater.session import reliable_checkpoint

from .tables import in_batches
from .words import Words, slices

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
RANGE_EDGES = 500_000  # edges in a range, as far as the sample tells
SAMPLE_DOCUMENTS = 20_000
SAMPLE_STEP = 200  # of a sampled document's edges, one in so many

_BYTES = np.arange(256)
_BREAKS = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~(_BREAKS | np.isin(_BYTES, list(b" \t")))
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE, _END = ord(" "), ord("\n")


def _joined(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of ranges of ``lengths`` from ``starts``, laid end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def _edges(texts: pa.Array, step: int = 1) -> pa.Array:
    """For every ``step``-th word, the up to five words from it on, each followed by a space, and a line feed."""
    words = Words(texts, _IN_WORD)
    count = len(words.starts)
    if not count:
        return pa.array([], pa.large_binary())
    piece = np.cumsum(_BREAKS[words.data])[words.starts]
    new = np.append(piece[1:] != piece[:-1], True)
    new[words.first[(words.first > 0) & (words.first <= count)] - 1] = True
    lasts = np.flatnonzero(new)
    last = np.repeat(lasts, np.diff(lasts, prepend=-1))
    # the words once more, with a single space after each
    sizes = words.ends - words.starts
    places = np.concatenate([[0], np.cumsum(sizes + 1)])
    spaced = np.full(places[-1], _SPACE, np.uint8)
    spaced[_joined(places[:-1], sizes)] = _LOWER[words.data[_joined(words.starts, sizes)]]
    first = np.arange(0, count, step)
    after = np.minimum(first + LONGEST, last[first] + 1)
    lengths = places[after] - places[first] + 1
    at = np.minimum(_joined(places[first], lengths), len(spaced) - 1)
    data, offsets = spaced[at], np.concatenate([[0], np.cumsum(lengths)])
    data[offsets[1:] - 1] = _END
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    for lang in pc.unique(batch.column("lang")).to_pylist():
        yield lang, batch.filter(pc.equal(batch.column("lang"), lang)).column("text")


def _range_bounds(docs: DataFrame) -> dict[str, list[bytes]]:
    """By language, the edges at which ranges begin, from a bounded sample of documents."""
    total = docs.count()
    fraction = min(1.0, SAMPLE_DOCUMENTS / max(total, 1))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang, texts in _by_language(batch):
                edges = _edges(texts, SAMPLE_STEP)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(edges), pa.string()), edges.cast(pa.binary())], ["lang", "edge"])

    sampled: dict[str, list[bytes]] = {}
    for row in in_batches(docs.sample(fraction, seed=1), pick, "lang string, edge binary").collect():
        sampled.setdefault(row["lang"], []).append(bytes(row["edge"]))
    every = max(round(RANGE_EDGES * fraction / SAMPLE_STEP), 1)
    return {lang: sorted(set(sorted(edges)[every::every])) for lang, edges in sampled.items()}


def _packed_edges(docs: DataFrame) -> DataFrame:
    """Edges as rows of one language and range: lang, range, edges (end to end, sorted), counts."""
    bounds = docs.sparkSession.sparkContext.broadcast(_range_bounds(docs))  # one edge per range

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang, texts in _by_language(batch):
                coded = _edges(texts).dictionary_encode()
                if not len(coded):
                    continue
                order = pc.array_sort_indices(coded.dictionary)
                edges = coded.dictionary.take(order)
                counts = np.bincount(coded.indices.to_numpy(), minlength=len(edges))[order.to_numpy()]
                cuts = [0, *(bisect_left(range(len(edges)), bound, key=lambda i: edges[i].as_py())
                             for bound in bounds.value.get(lang, ())), len(edges)]
                offsets = np.frombuffer(edges.buffers()[1], np.int64)
                filled = [i for i in range(len(cuts) - 1) if cuts[i] < cuts[i + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(filled), pa.string()), pa.array(filled, pa.int32()),
                     pa.array([edges.buffers()[2][offsets[cuts[i]]:offsets[cuts[i + 1]]].to_pybytes() for i in filled], pa.binary()),
                     pa.array([counts[cuts[i]:cuts[i + 1]] for i in filled], pa.list_(pa.int64()))],
                    ["lang", "range", "edges", "counts"])

    return in_batches(docs, pack, "lang string, range int, edges binary, counts array<long>")


def _flow(packed: pa.Table) -> pa.Table:
    """Phrases of one range that occur often enough, or may go on in the next range, with their counts."""
    blobs = packed["edges"].to_pylist()
    counts = packed["counts"].combine_chunks().flatten().to_numpy()
    data = np.frombuffer(b"".join(blobs), np.uint8)
    spaces, ends = np.flatnonzero(data == _SPACE), np.flatnonzero(data == _END)
    after = np.searchsorted(spaces, ends)  # words up to the end of each edge
    first = np.concatenate([[0], after[:-1]])
    starts = np.concatenate([[0], spaces[:-1] + 1])
    starts[first[1:]] += 1  # behind the line feed
    offsets = np.concatenate([[0], np.cumsum(spaces - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(spaces), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[(data != _SPACE) & (data != _END)])]).dictionary_encode()
    codes, known = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    # rows are sorted, so the range's first and last edge are among theirs
    tops = np.cumsum([blob.count(b"\n") for blob in blobs])
    lows = np.concatenate([[0], tops[:-1]])

    def text(row: int, length: int = LONGEST) -> bytes:
        begin = starts[first[row]]
        return data[begin:spaces[min(first[row] + length, after[row]) - 1] + 1].tobytes() if length else b""

    outer = [min(lows.tolist(), key=text), max((tops - 1).tolist(), key=text)]
    phrases, sums = [b""], [int(counts.sum())]
    rows, node = np.arange(len(ends)), np.zeros(len(ends), np.int64)
    for length in range(1, LONGEST + 1):
        going = after[rows] - first[rows] >= length
        rows, node = rows[going], node[going]
        _, example, node = np.unique(node * known + codes[first[rows] + length - 1], return_index=True, return_inverse=True)
        total = np.zeros(len(example), np.int64)
        np.add.at(total, node, counts[rows])
        kept = total >= LEAST_COUNT
        kept[node[np.isin(rows, outer)]] = True
        phrases += [text(row, length)[:-1] for row in rows[example[kept]].tolist()]
        sums += total[kept].tolist()
        rows, node = rows[kept[node]], node[kept[node]]
    return pa.table({"lang": pa.array([packed["lang"][0].as_py()] * len(sums), pa.string()),
                     "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": pa.array(sums, pa.int64())})


def phrase_counts(docs: DataFrame) -> DataFrame:
    """How often each phrase of one to five words occurs per language: lang, phrase, n.

    Phrases with fewer than 100 occurrences are left out; the empty phrase has the
    number of all words.  Letters A-Z count as a-z.  Phrases end at ``.,;:!?`` and
    line breaks.  A NULL language counts as ``und``; NULL and empty texts hold
    nothing; repeated rows all count.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = _packed_edges(texts).groupBy("lang", "range").applyInArrow(_flow, "lang string, phrase string, n long")
    return (counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= LEAST_COUNT) | (F.col("phrase") == "")))


def mine_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words per language, by how much they exceed chance.

    Cut in two, a phrase of a occurrences whose parts occur l and r times among n
    words scores floor(1000 * a * n / (l * r)); its lowest cut counts, the earliest
    of equals.  Phrases that only occur inside a longer one are left out.  Returns
    lang, rank, phrase, a, l, r, n, score.
    """
    counts = reliable_checkpoint(phrase_counts(docs))
    size = F.size(F.split("phrase", " "))
    phrases = counts.where(F.col("phrase").contains(" ")).withColumnRenamed("n", "a")
    # within a longer phrase as frequent as itself, every phrase is part of one that is a word longer
    around = (phrases.where(size > 2)
              .select("lang", F.explode(F.array(F.expr("substr(phrase, instr(phrase, ' ') + 1)"),
                                                F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_around")))
    open_ends = phrases.join(around, ["lang", "phrase"], "left").where("_around is null or _around < a").drop("_around")
    cut = (open_ends.withColumn("_k", F.explode(F.sequence(F.lit(1), size - 1)))
           .withColumn("_left", F.expr("substring_index(phrase, ' ', _k)"))
           .withColumn("_right", F.expr("substr(phrase, length(_left) + 2)")))
    part = [counts.select("lang", F.col("phrase").alias(f"_{side}"), F.col("n").alias(side[0])) for side in ("left", "right")]
    words = counts.where("phrase = ''").select("lang", "n")
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000 * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})").alias("score")
    scored = (cut.join(part[0], ["lang", "_left"]).join(part[1], ["lang", "_right"]).join(words, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "_k", "l", "r")).alias("_cut"))
              .select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"))
    ranked = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, salt_from="phrase")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
