"""Remove every byte that belongs to a long string occurring more than once.

This is suffix-array de-duplication without the array: suffixes need ordering
only through the threshold length, and only groups of equal ones matter.  A
radix sort finds them digit by digit, most significant first, and goes on only
with suffixes that still have company.

Two reductions keep the sort small.  Strings are represented by anchors: the
byte position whose short hash is the smallest in the string's first part, which
every copy of the string has at the same place.  And an anchor's strings are
first judged by ranges: the bytes that all strings of a range have in common
(its core) must repeat, and once everything the range touches (its reach)
repeats, all its strings do.  Only undecided ranges are split further, down to
single strings, so the result is exact.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import hash_bitmap, in_batches, may_contain, stored, texts_of
from .words import mix, powers, signed, slices, text_bytes

LENGTH = 400
GRAM = 16
SPREAD = 192  # an anchor stands in for the strings that start up to this many bytes before it
SLICE = 1 << 20  # bytes of text hashed at a time, as every byte takes a few hundred bytes of numbers
STEPS = (192, 16, 1)  # strings per range, pass by pass

_BASE = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)


class _Substrings:
    """Hashes of any substrings of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(len(data), _BASE)[:len(data)], dtype=np.uint64, out=self.sums[1:])
        self.shift = powers(len(data) + 1, _INVERSE)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbours."""
    out, width = values, 1
    while width < span:
        step = min(width, span - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


def _anchors(substrings: _Substrings, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, the text of each, and how near and far before it its strings start.

    Every string has one anchor: the first of the smallest grams among those
    that start in its first ``SPREAD`` bytes.
    """
    size = len(substrings.sums) - 1
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(size - GRAM + 1)
    place = np.uint64((1 << size.bit_length()) - 1)
    lowest = _lowest(substrings(at, at + GRAM) & ~place | at.astype(np.uint64), SPREAD)[:size - LENGTH + 1]
    anchor = (lowest & place).astype(np.int64)
    edge = np.zeros(len(anchor) + 1, bool)  # where a run of strings with the same anchor and text begins
    edge[0] = edge[-1] = True
    edge[1:-1] = anchor[1:] != anchor[:-1]
    edge[bounds[bounds <= len(anchor)]] = True
    ends = bounds[1:] - LENGTH + 1  # strings that start here or later leave the text
    edge[ends[(ends >= 0) & (ends <= len(anchor))]] = True
    runs = np.flatnonzero(edge)
    start, last = runs[:-1], runs[1:] - 1
    owner = np.searchsorted(bounds, start, side="right") - 1
    inside = start + LENGTH <= bounds[owner + 1]
    start, last, owner = start[inside], last[inside], owner[inside]
    found = anchor[start]
    return found, owner, found - last, found - start


def _ranges(substrings: _Substrings, anchors: np.ndarray, first: np.ndarray, last: np.ndarray, low: np.ndarray,
            count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the core and the reach of the strings that start ``low`` to ``low + count - 1`` bytes before an anchor.

    ``first`` and ``last`` bound each anchor's text.  The third result tells
    which ranges hold a string inside the text at all.
    """
    nearest, farthest = anchors - low, anchors - low - count + 1
    inside = (nearest >= first) & (farthest + LENGTH <= last)
    inside &= np.maximum(farthest, first) <= np.minimum(nearest, last - LENGTH)
    core_start, core_end = np.where(inside, nearest, 0), np.where(inside, farthest + LENGTH, 0)
    reach_start, reach_end = np.maximum(farthest, first), np.minimum(nearest + LENGTH, last)
    cut = (reach_start - farthest) * (LENGTH + SPREAD) + nearest + LENGTH - reach_end
    tag = low.astype(np.uint64) * np.uint64(1000) + np.uint64(count)
    core = mix(substrings(core_start, core_end) + tag)
    reach = mix(substrings(np.where(inside, reach_start, 0), np.where(inside, reach_end, 0))
                + mix(tag + (np.where(inside, cut, 0).astype(np.uint64) << np.uint64(20))))
    return core, reach, inside


_CELL = "digest long, start int, end int, core long, reach long, cell long"


def _range_finder(scanned: Broadcast, known: list[Broadcast]):
    """Emit the ranges of pass ``len(known)``: those within ranges that every earlier pass left open.

    ``scanned`` is a bitmap of the rows to read, one for each distinct text;
    ``known`` holds a bitmap of open ranges per earlier pass.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            rows = whole_batch.column("row").to_numpy().view(np.uint64)
            for batch in slices([whole_batch.filter(pa.array(may_contain(scanned.value, rows)))], limit=SLICE):
                data, bounds = text_bytes(batch.column("text"))
                substrings, all_digests = _Substrings(data), batch.column("digest").to_numpy()
                anchors, owner, near, far = _anchors(substrings, bounds)
                low = np.zeros(len(anchors), np.int64)
                for depth in range(len(known) + 1):
                    step = STEPS[depth]
                    if depth:
                        pieces = STEPS[depth - 1] // step
                        low = (low[:, None] + np.arange(pieces) * step).ravel()
                        anchors, owner, near, far = (np.repeat(x, pieces) for x in (anchors, owner, near, far))
                        own = (low <= far) & (low + step > near)
                        anchors, owner, near, far, low = (x[own] for x in (anchors, owner, near, far, low))
                    first, last, digests = bounds[owner], bounds[owner + 1], all_digests[owner]
                    core, reach, kept = _ranges(substrings, anchors, first, last, low, step)
                    cell = mix(digests.view(np.uint64) + mix(((anchors - first) * SPREAD + low).astype(np.uint64)))
                    if depth < len(known):
                        kept &= may_contain(known[depth].value, cell)
                    anchors, owner, near, far, low, core, reach, cell, digests = (
                        x[kept] for x in (anchors, owner, near, far, low, core, reach, cell, digests))
                first, last = bounds[owner], bounds[owner + 1]
                start = np.maximum(anchors - low - STEPS[len(known)] + 1, first) - first
                end = np.minimum(anchors - low + LENGTH, last) - first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(signed(core)),
                     pa.array(signed(reach)), pa.array(signed(cell))], ["digest", "start", "end", "core", "reach", "cell"])
    return find


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Stretches of repeated strings: digest, start, end (bytes).  They may overlap or repeat.

    ``texts`` has text, digest (equal for equal texts) and row (a hash per row).
    """
    spark, known = texts.sparkSession, []
    same = stored(texts.groupBy("digest").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("bytes")))
    scanned = spark.sparkContext.broadcast(hash_bitmap(same.select("row")))
    found = [same.where((F.col("copies") > 1) & (F.col("bytes") >= LENGTH)).select(
        "digest", F.lit(0).alias("start"), F.col("bytes").alias("end"))]
    for step in STEPS:
        cells = in_batches(texts, _range_finder(scanned, list(known)), _CELL).persist(StorageLevel.DISK_ONLY)
        cells.count()  # both sides of the join read what is stored
        repeated = cells.groupBy("core").agg(F.count("*").alias("_n")).where("_n > 1").select("core")
        company = stored(cells.join(repeated, "core"))
        cells.unpersist()
        if step == 1:
            found.append(company)
            break
        whole = company.groupBy("reach").agg(F.count("*").alias("_n"), F.min("cell").alias("cell")).where("_n > 1")
        found.append(company.join(whole.select("reach"), "reach", "left_semi"))
        # one range stands for all that repeat it whole
        left = company.join(whole.select("reach"), "reach", "left_anti").select("cell").union(whole.select("cell"))
        known.append(spark.sparkContext.broadcast(hash_bitmap(left)))
    return functools.reduce(DataFrame.union, [f.select("digest", "start", "end").distinct() for f in found])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 400-byte string that starts anywhere else too.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (removed
    runs), kept (the remaining bytes, which may cut a character in two).

    All copies of a string go, the first one included; strings are judged on
    the input and never run across documents.  NULL is an empty text.  Texts
    under 400 bytes stay whole.  Rows that share an id count as documents of
    their own.
    """
    texts = texts_of(docs).withColumn("digest", F.xxhash64("text")).withColumn("row", F.xxhash64("digest", "doc_id"))
    spans = (repeated_spans(texts.select("text", "digest", "row")).groupBy("digest")
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist(),
                                   batch.column("spans").to_pylist()):
                kept, at, runs = [], 0, 0
                for span in spans or ():
                    if span["start"] > at or not runs:
                        kept.append(text[at:span["start"]])
                        runs += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), runs, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return in_batches(texts.join(spans, "digest", "left").select("doc_id", "text", "spans"), cut,
                      "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
