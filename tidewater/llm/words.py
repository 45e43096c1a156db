"""Vectorised word splitting and hashing over Arrow string batches.

The functions work on the UTF-8 bytes of many texts at once, so a task spends
its time in numpy loops and its memory stays near a few times ``SLICE_BYTES``
however large the partition is.  One text is never cut: a text longer than a
slice is handled alone.

All hashes are 64-bit and seeded with constants, so every task on every machine
agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_values(word_bytes: np.ndarray) -> np.ndarray:
    """A random odd 64-bit value per byte, zero for bytes outside words."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    upper = np.arange(ord("A"), ord("Z") + 1)
    values[upper] = values[upper + 32]  # A-Z hash as a-z
    return np.where(word_bytes, values, np.uint64(0))


_ALL = np.arange(256)
#: Words are runs without space, tab, line feed, vertical tab, form feed or carriage return.
SPACED = ~np.isin(_ALL, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A)) | (
    (_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)


def mix(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int, base: int = _MULTIPLIER) -> np.ndarray:
    out = np.full(max(count, 1), np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end and each text's bounds; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of many texts: byte bounds, hashes and each text's word range."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray):
        self.data, self.bounds = text_bytes(texts)
        inside = word_bytes[self.data]
        edge = np.empty(len(self.data) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        if len(self.data):
            edge[0], edge[-1] = inside[0], inside[-1]
        else:
            edge[:] = False
        # a word never runs on into the next text
        joints = self.bounds[1:-1]
        joints = np.unique(joints[(joints > 0) & (joints < len(self.data))])
        joined = joints[inside[joints] & inside[joints - 1]] if len(joints) else joints
        marks = np.flatnonzero(edge)
        if len(joined):
            marks = np.sort(np.concatenate([marks, joined, joined]))
        self.starts, self.ends = marks[0::2], marks[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)  # first word of each text, then the total
        self._values = _byte_values(word_bytes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """One hash per word, blind to the case of A-Z; of its first ``longest`` bytes if given."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        gaps = np.diff(np.append(self.starts, len(self.data)))
        place = np.arange(self.starts[0], len(self.data)) - np.repeat(self.starts, gaps)
        most = int((self.ends - self.starts).max())
        table = powers(most + 1)
        if longest is not None:
            table[min(longest, most + 1):] = 0
        values = self._values[self.data[self.starts[0]:]] * table[np.minimum(place, most)]
        return mix(np.add.reduceat(values, self.starts - self.starts[0]))


def sequences(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` consecutive words.

    Returns the hash starting at each word and whether the run stays inside
    its text; hashes of runs that do not are meaningless.
    """
    count = len(hashes)
    out = np.zeros(count, np.uint64)
    for step, weight in enumerate(powers(length, int(_STEP))):
        if step < count:
            out[:count - step] += hashes[step:] * weight
    last = np.repeat(first[1:], np.diff(first))
    return mix(out + np.uint64(length)), np.arange(count) + length <= last


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return values.view(np.int64)


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list per row from values laid end to end."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
