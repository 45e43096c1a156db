"""Wavelet matrix: a token sequence as bit planes that answer queries in place.

Plane by plane from the highest bit, each token's bit is stored and the tokens
are stably reordered, zeros before ones.  With the running count of ones every
512 bits, a file supports reading any token, counting a token in a range and
finding its occurrences without decoding the sequence.

File layout (little endian): the magic ``TWM1``, a JSON header preceded by its
length as unsigned 32-bit, then Zstandard frames in the order and of the
lengths that the header lists: document ids, document ends, and per plane its
bits followed by its rank samples.
"""

from __future__ import annotations

import json

import numpy as np
import zstandard

MAGIC = b"TWM1"
BLOCK = 512


def _samples(packed: np.ndarray) -> np.ndarray:
    """Ones before each block of 512 bits, then all ones."""
    full = np.zeros(-(-len(packed) // (BLOCK // 8)) * (BLOCK // 8), np.uint8)
    full[:len(packed)] = packed
    ones = np.bitwise_count(full.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
    return np.concatenate([[np.uint32(0)], np.cumsum(ones, dtype=np.uint32)])


def encode(tokens: np.ndarray, doc_ids: list[int | None], ends: np.ndarray) -> bytes:
    """One file: ``tokens`` of whole documents end to end, document ``i`` ending before ``ends[i]``."""
    width = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
    rest = tokens.astype(np.uint16 if width <= 16 else np.uint32)
    parts = [np.array([0 if d is None else d for d in doc_ids], "<i8"), np.asarray(ends, "<i8")]
    zeros = []
    for shift in range(width - 1, -1, -1):
        bits = (rest >> shift & 1).astype(bool)
        packed = np.packbits(bits, bitorder="little")
        parts += [packed, _samples(packed).astype("<u4")]
        low = rest[~bits]
        zeros.append(len(low))
        rest = np.concatenate([low, rest[bits]])
    frames = [zstandard.compress(p.tobytes(), 1) for p in parts]
    header = json.dumps({"tokens": len(tokens), "width": width, "zeros": zeros, "frames": [len(f) for f in frames],
                         "null_ids": [i for i, d in enumerate(doc_ids) if d is None]}).encode()
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *frames])


class WaveletFile:
    """Read access to the bytes that ``encode`` returned."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet token file")
        size = int.from_bytes(data[4:8], "little")
        head = json.loads(data[8:8 + size])
        at, parts = 8 + size, []
        for length in head["frames"]:
            parts.append(zstandard.decompress(data[at:at + length]))
            at += length
        self.length, self.width, self.zeros = head["tokens"], head["width"], head["zeros"]
        self.doc_ids: list[int | None] = np.frombuffer(parts[0], "<i8").tolist()
        for i in head["null_ids"]:
            self.doc_ids[i] = None
        self.ends = np.frombuffer(parts[1], "<i8")
        self.planes = [np.frombuffer(p, np.uint8) for p in parts[2::2]]
        self.ranks = [np.frombuffer(p, "<u4") for p in parts[3::2]]

    def _ones(self, plane: int, position: int) -> int:
        """Ones before ``position``."""
        block = position // BLOCK
        start = block * (BLOCK // 8)
        bits = np.unpackbits(self.planes[plane][start:start + BLOCK // 8], bitorder="little")
        return int(self.ranks[plane][block]) + int(bits[:position - block * BLOCK].sum())

    def _select(self, plane: int, order: int, one: bool) -> int:
        """Position of the ``order``-th (from 0) one or zero."""
        counts = self.ranks[plane].astype(np.int64)
        if not one:
            counts = np.arange(len(counts)) * BLOCK - counts
        block = int(np.searchsorted(counts, order, side="right")) - 1
        start = block * (BLOCK // 8)
        bits = np.unpackbits(self.planes[plane][start:start + BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[order - counts[block]])

    def __getitem__(self, position: int) -> int:
        """The token at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        token = 0
        for plane, zeros in enumerate(self.zeros):
            ones, byte = self._ones(plane, position), self.planes[plane][position >> 3]
            bit = int(byte >> (position & 7)) & 1
            token = token << 1 | bit
            position = zeros + ones if bit else position - ones
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Bounds of ``token`` from ``[start, end)`` in the order after the last plane."""
        if token >> self.width:
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if token >> (self.width - 1 - plane) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` in ``[start, end)``."""
        a, b = self._range(token, start, self.length if end is None else end)
        return b - a

    def find(self, token: int) -> list[int]:
        """Every position of ``token``, ascending."""
        found = []
        for position in range(*self._range(token, 0, self.length)):
            for plane in range(self.width - 1, -1, -1):
                one = bool(token >> (self.width - 1 - plane) & 1)
                position = self._select(plane, position - self.zeros[plane] * one, one)
            found.append(position)
        return found

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        out = np.zeros(self.length, np.uint16 if self.width <= 16 else np.uint32)
        for plane in range(self.width - 1, -1, -1):
            bits = np.unpackbits(self.planes[plane], count=self.length, bitorder="little").view(bool)
            before = np.empty_like(out)
            before[~bits] = out[:self.zeros[plane]]
            before[bits] = out[self.zeros[plane]:] | out.dtype.type(1 << (self.width - 1 - plane))
            out = before
        return out
