"""Text fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every position of a text, the value of a polynomial
over all characters before it, modulo a prime.  Two entries give the hash of the
span between them, so any two spans compare in one step and the longest common
extension of two places is found by binary search.

A fingerprint is a small selection of such a prefix array: evenly spaced
positions, for texts that begin alike, and positions chosen by the characters
before them, which two texts share wherever they share a passage.  Spans of two
fingerprints compare like spans of the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ship_package

PRIME = (1 << 61) - 1
BASE = 1_186_312_943_740_018_177
INVERSE = pow(BASE, -1, PRIME)
BLOCK = 1 << 12  # characters hashed at a time; sums of as many 51-bit products fit 64 bits
SIZE = 16  # positions of each kind in a fingerprint
WINDOW = 16  # characters that decide whether the position after them is chosen
LEAST = 8  # shorter spans in common are left to chance

_LOW = np.uint64((1 << 31) - 1)
_PRIME = np.uint64(PRIME)
_SCATTER = np.uint64(0x9E3779B97F4A7C15)  # spreads the hashes of short windows over all 64 bits


def _reduced(x: np.ndarray) -> np.ndarray:
    x = (x & _PRIME) + (x >> np.uint64(61))
    return np.minimum(x, x - _PRIME)  # below the prime the difference wraps around to a larger number


def _times(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo the prime, from halves that fit 64 bits."""
    a_high, a_low, b_high, b_low = a >> np.uint64(31), a & _LOW, b >> np.uint64(31), b & _LOW
    middle = a_high * b_low + a_low * b_high
    return _reduced(a_high * b_high * np.uint64(2) + (middle >> np.uint64(30))
                    + ((middle & np.uint64((1 << 30) - 1)) << np.uint64(31)) + a_low * b_low)


@lru_cache(maxsize=256)
def _powers(base: int, block: int = 0) -> np.ndarray:
    """``base`` to the power of ``BLOCK`` numbers from ``block`` * ``BLOCK`` on."""
    if block:
        return _times(_powers(base), np.uint64(pow(base, block * BLOCK, PRIME)))
    out = np.ones(1, np.uint64)
    while len(out) < BLOCK:
        out = np.concatenate([out, _times(out, np.uint64(pow(base, len(out), PRIME)))])
    return out


@lru_cache(maxsize=256)
def _halves(block: int) -> tuple[np.ndarray, np.ndarray]:
    powers = _powers(BASE, block)
    return powers >> np.uint64(31), powers & _LOW


@lru_cache(maxsize=1 << 12)
def _inverse_block(block: int) -> int:
    return pow(INVERSE, block * BLOCK, PRIME)


@lru_cache(maxsize=1)
def _inverse_powers() -> list[int]:
    return _powers(INVERSE).tolist()


def _inverse(exponent: int) -> int:
    """``INVERSE`` to the power of ``exponent``."""
    return _inverse_block(exponent // BLOCK) * _inverse_powers()[exponent % BLOCK] % PRIME


def _longest(fits: Callable[[int], bool], most: int) -> int:
    """The largest length up to ``most`` that fits, if all shorter ones do too."""
    least = 0
    while least < most:
        middle = (least + most + 1) // 2
        least, most = (middle, most) if fits(middle) else (least, middle - 1)
    return least


class PrefixHashes:
    """The prefix array of one text; it takes 8 bytes a character."""

    def __init__(self, text: str):
        self.at = np.zeros(len(text) + 1, np.uint64)
        marked = []
        for start in range(0, len(text), BLOCK):
            codes = np.frombuffer(text[start:start + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
            marked.append(np.flatnonzero((codes & np.uint32(7)) == 0) + (start + 1))
            codes = codes + np.uint64(1)
            high, low = (_reduced(np.cumsum(part[:len(codes)] * codes)) for part in _halves(start // BLOCK))
            sums = ((high << np.uint64(31)) & _PRIME) + (high >> np.uint64(30)) + low + self.at[start]
            self.at[start + 1:start + len(codes) + 1] = _reduced(sums)
        #: positions behind a character whose code is a multiple of eight, such as the space
        self.marked = np.concatenate(marked) if marked else np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.at) - 1

    def span(self, start: int, end: int) -> int:
        """Hash of the characters from ``start`` to before ``end``; equal spans have equal hashes."""
        return (int(self.at[end]) - int(self.at[start])) * _inverse(start) % PRIME

    def common_extension(self, start: int, other: PrefixHashes, place: int) -> int:
        """How many characters from ``start`` equal those of ``other`` from ``place``."""
        return _longest(lambda n: self.span(start, start + n) == other.span(place, place + n),
                        min(len(self) - start, len(other) - place))

    def windows(self, places: np.ndarray, block: int) -> np.ndarray:
        """Hashes of the ``WINDOW`` characters (or all, near the beginning) before ``places``, if these begin in ``block``."""
        first = np.maximum(places - WINDOW, 0)
        return _times(_reduced(self.at[places] + _PRIME - self.at[first]), _powers(INVERSE, block)[first - block * BLOCK])


def _spacing(length: int) -> int:
    """The power of two that puts at most ``SIZE`` even steps into ``length``."""
    return 1 << max((length - 1) // SIZE, 0).bit_length()


def fingerprint_of(text: str) -> str:
    """``length;even positions' hashes;level:position:hash of the chosen ones`` in hexadecimal.

    Of the marked positions, those are chosen where the hash of the characters
    before them is among the text's smallest; the level says how small.  Only the first place of a repeated
    window counts.
    """
    hashes = PrefixHashes(text)
    length = len(hashes)
    values, places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    begins = np.searchsorted(hashes.marked, np.arange(0, length, BLOCK) + WINDOW).tolist()
    for block, (start, end) in enumerate(zip([0, *begins[1:]], [*begins[1:], len(hashes.marked)])):
        marked = hashes.marked[start:end]
        order = hashes.windows(marked, block) * _SCATTER >> np.uint64(3)
        values, first = np.unique(np.concatenate([values, order]), return_index=True)
        places = np.concatenate([places, marked])[first][:SIZE + 1]
        values = values[:SIZE + 1]
    levels = [61 - int(v).bit_length() for v in values]
    least = levels[SIZE] + 1 if len(levels) > SIZE else 0
    chosen = sorted((int(p), level) for p, level in zip(places, levels) if level >= least)
    even = hashes.at[_spacing(length)::_spacing(length)].tolist() if length else []
    return ";".join([f"{length:x}", ",".join(f"{h:x}" for h in [*even, int(hashes.at[-1])]), f"{least:x}",
                     ",".join(f"{level:x}:{p:x}:{int(hashes.at[p]):x}" for p, level in chosen)])


def _parsed(fingerprint: str) -> tuple[int, dict[int, int], int, list[tuple[int, int, int]]]:
    """Length, even positions with their hashes, least level, chosen positions."""
    length, even, least, chosen = fingerprint.split(";")
    n, hashes = int(length, 16), [int(h, 16) for h in even.split(",")]
    step = _spacing(n)
    return (n, {min((i + 1) * step, n) if i < len(hashes) - 1 else n: h for i, h in enumerate(hashes)}, int(least, 16),
            [tuple(int(x, 16) for x in c.split(":")) for c in chosen.split(",") if c])


def likeness_of(one: str, other: str) -> float:
    """The share of characters in spans that both fingerprints hold, 0 to 1.

    The common beginning is found by binary search over the positions that both
    hold.  Behind it, spans between chosen positions are looked up in the other
    text and extended, again by binary search.  Two empty texts are alike.
    """
    if one == other:
        return 1.0
    (n, even, level, chosen), (m, even2, level2, chosen2) = _parsed(one), _parsed(other)
    if not n or not m:
        return 0.0
    level = max(level, level2)
    a = {**even, **{p: h for lv, p, h in chosen if lv >= level}}
    b = {**even2, **{p: h for lv, p, h in chosen2 if lv >= level}}
    both = sorted(a.keys() & b.keys())
    begin = _longest(lambda k: a[both[k - 1]] == b[both[k - 1]], len(both))
    begin = both[begin - 1] if begin else 0

    def behind(length: int, hashes: dict[int, int], picked: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
        inside = [(p, h) for lv, p, h in picked if lv >= level and begin < p < length]
        return [(begin, hashes.get(begin, 0)), *inside, (length, hashes[length])] if begin < length else []

    def span(points: list[tuple[int, int]], i: int, steps: int) -> tuple[int, int]:
        (start, low), (end, high) = points[i], points[i + steps]
        return end - start, (high - low) * _inverse(start) % PRIME

    mine, theirs = behind(n, a, chosen), behind(m, b, chosen2)
    known = {span(theirs, j, 1): j for j in range(len(theirs) - 1)}
    shared, i = begin, 0
    while i < len(mine) - 1:
        j = known.get(span(mine, i, 1))
        steps = 0 if j is None else _longest(lambda k: span(mine, i, k) == span(theirs, j, k),
                                             min(len(mine) - i, len(theirs) - j) - 1)
        if mine[i + steps][0] - mine[i][0] >= LEAST:
            shared += mine[i + steps][0] - mine[i][0]
        i += max(steps, 1)
    return min(2 * shared / (n + m), 1.0)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a string column; NULL counts as the empty text."""
    ship_package(SparkSession.getActiveSession())

    def each(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string())

    return F.arrow_udf(each, "string")(text.cast("string"))


def likeness(one: Column, other: Column) -> Column:
    """How alike the texts of two fingerprints are, 0 to 1; NULL if either is NULL."""
    ship_package(SparkSession.getActiveSession())

    def each(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([None if a is None or b is None else likeness_of(a, b)
                         for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())

    return F.arrow_udf(each, "double")(one, other)
