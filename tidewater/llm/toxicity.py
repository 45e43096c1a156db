"""Toxic passages by maximum-scoring segments of word log-odds.

Labelled documents give every word, and every word beginning, its log-odds
between toxic and clean text, smoothed by a Dirichlet prior and reduced by one
standard error so that rare words count little.  A linear scan then finds the
word runs whose log-odds, less a small cost per word, add up highest.  How high
such runs get by chance in clean text follows an extreme-value law; what a
document's passages exceed it by is turned into a probability, together with its
share of exclamation marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint

from .tables import in_batches, texts_of
from .words import ALPHANUMERIC, Words, mix, slices

SAMPLE = 20_000  # labelled documents to learn from, half of them toxic if there are as many
BUCKETS = 1 << 18
STEM_BYTES = (4, 6)
FOLDS = 8  # each part of the labelled documents is scored with what the others taught
PRIOR = 0.5
WORD_COST = 0.05
REJECT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores and what runs of them reach by chance."""

    scores: np.ndarray  # per hash bucket
    decay: float  # chance runs of score s become rarer as exp(-decay * s)
    density: float  # chance runs per word
    intercept: float
    slope: float
    emphasis: float  # weight of exclamation marks

    def probability(self, surprise: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * surprise + self.emphasis * marks, -30, 30)))


def _features(words: Words) -> list[np.ndarray]:
    """Hash buckets of each word and of its beginnings."""
    mask = np.uint64(BUCKETS - 1)
    return [(hashes & mask).astype(np.int64) for hashes in (
        words.hashes(), *(mix(words.hashes(size) + np.uint64(size)) for size in STEM_BYTES))]


def _passages(scores: np.ndarray, owner: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and sums of the highest-scoring runs within each text, of at least ``least``.

    A run starts where the running sum leaves its lowest point and ends at its
    peak; what follows the peak is scanned again until nothing is left.
    """
    scores = scores.astype(np.float64)
    apart = owner * (np.abs(scores).sum() + 1.0)  # every text starts below all sums of the one before
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(scores):
        after = np.cumsum(scores) - apart
        height = after - np.minimum.accumulate(after - scores)
        height[height < 1e-6] = 0
        above = np.concatenate([[False], height > 0, [False]])
        edges = np.flatnonzero(above[1:] != above[:-1])
        cuts = np.flatnonzero(np.diff(owner)) + 1
        cuts = cuts[above[cuts] & above[cuts + 1]]
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
        starts, stops = edges[0::2], edges[1::2]
        if not len(starts):
            break
        peaks = np.maximum.reduceat(np.append(height, 0), np.stack([starts, stops], 1).ravel())[0::2]
        high = peaks >= least
        starts, stops, peaks = starts[high], stops[high], peaks[high]
        if not len(starts):
            break
        run = np.repeat(np.arange(len(starts)), stops - starts)
        at = np.arange(len(run)) + np.repeat(starts - (np.cumsum(stops - starts) - (stops - starts)), stops - starts)
        tops = at[height[at] == peaks[run]]
        ends = tops[np.unique(run[height[at] == peaks[run]], return_index=True)[1]] + 1
        found.append((starts, ends, peaks))
        change = np.zeros(len(scores) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
        scores[np.cumsum(change[:-1]) > 0] = -1.0  # taken
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0)
    starts, ends, peaks = map(np.concatenate, zip(*found))
    order = np.argsort(starts)
    return starts[order], ends[order], peaks[order]


def _word_scores(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-odds per bucket from word counts in clean (0) and toxic (1) text."""
    smooth = counts + PRIOR
    totals = smooth.sum(axis=1, keepdims=True)
    clean, toxic = np.log(smooth / (totals - smooth))
    odds = toxic - clean
    error = np.sqrt((1 / smooth).sum(axis=0))
    return np.sign(odds) * np.maximum(np.abs(odds) - error, 0)


def _marks(words: Words) -> np.ndarray:
    """Exclamation marks for each word of a text, at most 1."""
    seen = np.concatenate([[0], np.cumsum(words.data == ord("!"))])
    return np.minimum(np.diff(seen[words.bounds]) / np.maximum(words.counts, 1), 1.0)


def _run_scores(table: np.ndarray, words: Words) -> np.ndarray:
    """Score of every word; a word that a text has already used against itself adds nothing again."""
    features = _features(words)
    scores = np.max([table[part] for part in features], axis=0)
    against = np.flatnonzero(scores > 0)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)[against]
    first = np.unique(owner * BUCKETS + features[0][against], return_index=True)[1]
    again = np.ones(len(against), bool)
    again[first] = False
    scores[against[again]] = 0
    return scores - WORD_COST


def _sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` labelled documents: toxic, fold (for cross-fitting), text."""
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(size // 2) for label in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))  # two numbers per row, at most ``size`` rows
    fold = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    return reliable_checkpoint(texts_of(docs).join(chosen, F.col("doc_id") == F.col("_id")).select("toxic", fold, "text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) and the texts they belong to.

    At most ``sample`` labelled documents are used, picked by a hash of their
    ids.  Each fold is scored with the log-odds of the other folds when the chance
    law and the probability are fitted.  NULL labels and labels without a
    document are ignored; without toxic or clean examples every text gets the
    same probability.
    """
    training = _sample(docs, labels, sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), ALPHANUMERIC)
            kind = (batch.column("fold").to_numpy() * 2 + batch.column("toxic").to_numpy()).astype(np.int64)
            owner, features = np.repeat(np.arange(batch.num_rows), words.counts), _features(words)
            # a text that repeats a line is no more evidence than one that has it once
            once = np.unique(owner * BUCKETS + features[0], return_index=True)[1]
            buckets, n = np.unique(np.concatenate([kind[owner[once]] * BUCKETS + part[once] for part in features]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(n, pa.int64())], ["bucket", "n"])

    totals = in_batches(training, count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FOLDS * 2 * BUCKETS)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    counts = counts.reshape(FOLDS, 2, BUCKETS)
    total = counts.sum(axis=0)
    tables = docs.sparkSession.sparkContext.broadcast(
        np.stack([_word_scores(total - part).astype(np.float32) for part in counts]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), ALPHANUMERIC)
            fold = np.repeat(batch.column("fold").to_numpy(), words.counts)
            scores = np.zeros(len(fold), np.float32)
            for part in np.unique(fold):
                scores = np.where(fold == part, _run_scores(tables.value[part], words), scores)
            owner = np.repeat(np.arange(batch.num_rows), words.counts)
            starts, _, peaks = _passages(scores, owner, 0.0)
            per_text = np.bincount(owner[starts], minlength=batch.num_rows)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32()), pa.array(peaks))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words.counts, pa.int64()), pa.array(_marks(words)), lists],
                                             ["toxic", "n_words", "marks", "peaks"])

    scored = reliable_checkpoint(in_batches(training, score, "toxic int, n_words long, marks double, peaks array<double>"))
    chance = scored.where("toxic = 0").agg(
        F.sum("n_words"), F.sum(F.size("peaks")), F.sum(F.aggregate("peaks", F.lit(0.0), lambda a, x: a + x))).first()
    n_words, runs, height = (float(v or 0) for v in chance)
    decay, density = (runs + 1) / (height + 1), (runs + 1) / (n_words + 1)
    rows = scored.toArrow()  # at most ``sample`` rows
    owner = np.repeat(np.arange(rows.num_rows), [len(p) for p in rows["peaks"].to_pylist()])
    peaks = rows["peaks"].combine_chunks().flatten().to_numpy() if rows.num_rows else np.zeros(0)
    surprise = _surprise(peaks, owner, rows["n_words"].to_numpy(), decay, density)[0]
    fitted = _logistic(np.stack([surprise, rows["marks"].to_numpy()], 1), rows["toxic"].to_numpy())
    return ToxicityModel(_word_scores(total).astype(np.float32), decay, density, *fitted)


def _surprise(peaks: np.ndarray, owner: np.ndarray, n_words: np.ndarray, decay: float,
              density: float) -> tuple[np.ndarray, np.ndarray]:
    """Per text and per run: how far runs exceed what the text's length gives by chance (natural log)."""
    each = np.maximum(decay * peaks - np.log(np.maximum(density * n_words[owner], 1.0)), 0)
    return np.bincount(owner, each, len(n_words)), each


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Intercept and one weight of 0 or more per column, by Newton steps with a weak penalty on the weights."""
    design, theta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    if not len(x) or y.min() == y.max():
        share = (float(y.sum()) + 1) / (len(y) + 2)
        return float(np.log(share / (1 - share))), *[0.0] * x.shape[1]
    penalty = np.diag([1e-3, *[1e-2] * x.shape[1]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, design.T @ (y - p) - penalty @ theta)
        theta += np.clip(step, -2, 2)
    return float(theta[0]), *np.maximum(theta[1:], 0).tolist()


def _text_passages(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, ...]:
    """Each text's probability; then each run's surprise, first word, end word and text."""
    words = Words(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    starts, ends, peaks = _passages(_run_scores(model.scores, words), owner, 0.0)
    of_text = owner[starts]
    total, each = _surprise(peaks, of_text, words.counts, model.decay, model.density)
    return model.probability(total, _marks(words)), each, starts - words.first[of_text], ends - words.first[of_text], of_text


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability of toxicity and the passages it rests on, per input row.

    Returns doc_id, score (0 to 1) and passages (first word, end word,
    surprise), counted in words from 0.  NULL, empty and wordless texts have no
    passages and get the model's lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, each, starts, ends, of_text = _text_passages(batch.column("text"), shared.value)
            told = each > 0
            runs = pa.StructArray.from_arrays(
                [pa.array(starts[told], pa.int32()), pa.array(ends[told], pa.int32()), pa.array(each[told])], ["start", "end", "surprise"])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(of_text[told], minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)], ["doc_id", "score", "passages"])

    return in_batches(texts_of(docs), score,
                      "doc_id long, score double, passages array<struct<start:int,end:int,surprise:double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, reject: float = REJECT) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose probability is below ``reject``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = _text_passages(batch.column("text"), shared.value)[0]
            yield batch.filter(pa.array(scores < reject))

    return in_batches(docs, keep, docs.schema)
