"""Stretches of text that repeat themselves with a fixed period.

A stretch has period q where every word equals the word q places before it.  The
words of a text are read once, in order, with the match length of every lag (a
diagonal of the word-by-word comparison) that is matching just now.  A diagonal
that stops matching gives its run at once if it is long enough.

Comparing each word with all earlier places of the same word would take
quadratic time on frequent words.  A diagonal is therefore opened only where a
whole block of words stood before, at the nearest such place.  No run is lost: in
a run with smallest period q, a block of q words or more occurs q places earlier
and never nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .tables import in_batches, texts_of
from .words import slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
BLOCK = 16  # the shortest match of a run with at least 24 words and three periods
SLICE_BYTES = 1 << 20

SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _openings(words: np.ndarray) -> dict[int, list[int]]:
    """By position, the lags at which a block of words that starts there stood earlier.

    Blocks double in size; each size serves the lags up to it.  Equal blocks get
    equal numbers, made from the numbers of their halves.
    """
    opened: dict[int, list[int]] = {}
    names, size = words, 1
    while True:
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        if not again.any():
            return opened
        if size >= BLOCK:
            lag = np.zeros(len(names) + 1, np.int64)
            lag[order[1:][again] + 1] = (order[1:] - order[:-1])[again]
            lag[(lag > size) | (lag <= size // 2) & (size > BLOCK)] = 0
            for i in np.flatnonzero((lag[1:] > 0) & (lag[1:] != lag[:-1])).tolist():
                opened.setdefault(i, []).append(int(lag[i + 1]))
        if len(names) <= size:
            return opened
        names = np.unique(names[:-size] * np.int64(len(words) + 1) + names[size:], return_inverse=True)[1]
        size *= 2


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, in words, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    opened = _openings(codes)
    if not opened:
        return []
    text, runs = codes.tolist(), []
    matching: dict[int, int] = {}  # lag: words matched so far
    for i in range(min(opened), len(text) + 1):
        for lag in list(matching):
            if i < len(text) and text[i] == text[i - lag]:
                matching[lag] += 1
            else:
                length = matching.pop(lag) + lag
                if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    runs.append((i - length, length, lag))
        for lag in opened.get(i, ()):
            matching.setdefault(lag, 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repetitions: of each run, only the first period stays."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document and its text without their repetitions.

    Returns doc_id, n_words, runs (start, length and period in words, ordered by
    start, then period) and collapsed, the kept words joined by single spaces.
    Words are separated by ASCII white space.  A run has at least 24 words and
    three periods.  NULL and empty texts have no words; repeated rows are
    handled one by one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            counts, found, collapsed = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                runs = periodic_runs(words)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                collapsed.append(b" ".join(_kept(words, runs)).decode())
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(run)),
                 pa.array(collapsed, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return in_batches(texts_of(docs), find, SCHEMA)
