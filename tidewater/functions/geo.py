"""Map helpers: Web-Mercator cells and encoded polylines."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

TILE = 256.0
POLYLINE_BYTES = 1 << 18  # text decoded together


def mercator_x(lng: Column, zoom: Column) -> Column:
    """Pixel x of a longitude on a map ``256 * 2^zoom`` pixels wide."""
    return (lng + F.lit(180.0)) / F.lit(360.0) * F.lit(TILE) * F.pow(F.lit(2.0), zoom)


def mercator_y(lat: Column, zoom: Column) -> Column:
    """Pixel y of a latitude on the same map."""
    rad = F.radians(lat)
    merc = F.log(F.tan(rad) + F.lit(1.0) / F.cos(rad))
    return (F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0) * F.lit(TILE) * F.pow(F.lit(2.0), zoom)


def polyline_problem(encoded: Column) -> Column:
    """Why an encoded polyline has no vertices (NULL: it has), told without decoding it.

    Characters up to ``^`` end a number; a whole polyline ends with one and has an even count of them.
    """
    ends = F.length(F.regexp_replace(encoded, r"[^\x00-\x5E]+", ""))
    whole = F.regexp_like(F.right(encoded, F.lit(1)), F.lit(r"[\x00-\x5E]")) & (ends % 2 == 0)
    return F.when(encoded.isNull(), F.lit("no geometry")).when(encoded == "", F.lit("empty geometry")) \
        .when(~whole, F.lit("undecodable geometry"))


def decode_polyline(encoded: str | None, precision: int = 5) -> list[tuple[float, float]] | None:
    """Decode an encoded polyline (latitude first) into (lat, lon) pairs."""
    if encoded is None:
        return None
    factor = 10 ** precision
    coords, index, lat, lon = [], 0, 0, 0
    n = len(encoded)
    while index < n:
        deltas = []
        for _ in range(2):
            shift = result = 0
            while True:
                if index >= n:
                    raise ValueError("truncated polyline")
                b = ord(encoded[index]) - 63
                index += 1
                result |= (b & 0x1F) << shift
                shift += 5
                if b < 0x20:
                    break
            deltas.append(~(result >> 1) if result & 1 else result >> 1)
        lat += deltas[0]
        lon += deltas[1]
        coords.append((round(lat / factor, precision), round(lon / factor, precision)))
    return coords


def decode_polylines(encoded: pa.Array) -> pa.Array:
    """Decode a column of polylines into lists of (lat, lon) structs, NULL where one is cut short.

    Texts are decoded together, a few MB at a time, without an object for every vertex.
    """
    lengths = pc.fill_null(pc.binary_length(encoded), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // POLYLINE_BYTES)) + 1), len(encoded)]
    return pa.concat_arrays([_decode_slice(encoded.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])


def _decode_slice(encoded: pa.Array) -> pa.Array:
    path = pa.list_(pa.struct([("lat", pa.float64()), ("lon", pa.float64())]))
    texts = encoded.cast(pa.binary()).to_pylist()
    sizes = np.array([len(t or b"") for t in texts], np.int64)
    row = np.repeat(np.arange(len(texts)), sizes)
    chars = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8).astype(np.int64) - 63
    ends = np.flatnonzero(chars < 32)  # of numbers
    digits = np.diff(ends, prepend=-1)
    # one by one: missing texts, other characters, very long numbers, and texts without whole pairs of numbers
    single = np.array([t is None for t in texts], bool)
    single[row[(chars < 0) | (chars > 63)]] = True
    single[row[ends[digits > 7]]] = True
    filled = np.flatnonzero(sizes)
    single[filled[chars[np.cumsum(sizes)[filled] - 1] >= 32]] = True
    single |= np.bincount(row[ends], minlength=len(texts)) % 2 == 1

    together = ~single[row]
    chars, row = chars[together], row[together]
    ends = np.flatnonzero(chars < 32)
    digits = np.diff(ends, prepend=-1)
    starts = ends - digits + 1
    places = np.arange(len(chars)) - np.repeat(starts, digits)
    values = np.add.reduceat((chars & 31) << (5 * places), starts) if len(starts) else starts
    steps = np.where(values & 1, ~(values >> 1), values >> 1).reshape(-1, 2)
    counts = np.bincount(row[ends], minlength=len(texts))[~single] // 2
    offsets = np.concatenate([[0], np.cumsum(counts)])
    sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(steps, axis=0)])
    places = (sums[1:] - np.repeat(sums[offsets[:-1]], counts, axis=0)) / 1e5
    points = pa.StructArray.from_arrays([np.ascontiguousarray(c) for c in places.T], fields=list(path.value_type))
    decoded = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), points).cast(path)
    if not single.any():
        return decoded
    others = pa.array([_decode_or_none(encoded[int(i)].as_py()) for i in np.flatnonzero(single)], path)
    order = np.empty(len(texts), np.int64)
    order[np.concatenate([np.flatnonzero(~single), np.flatnonzero(single)])] = np.arange(len(texts))
    return pa.concat_arrays([decoded, others]).take(pa.array(order))


def _decode_or_none(encoded: str | None) -> list[dict[str, float]] | None:
    try:
        points = decode_polyline(encoded)
    except ValueError:
        return None
    return points and [{"lat": lat, "lon": lon} for lat, lon in points]


def encode_polyline(points: list[tuple[float, float]], precision: int = 5) -> str:
    """Encode (lat, lon) pairs; the inverse of :func:`decode_polyline`."""
    factor = 10 ** precision
    out, prev = [], (0, 0)
    for lat, lon in points:
        cur = (int(round(lat * factor)), int(round(lon * factor)))
        for d in (cur[0] - prev[0], cur[1] - prev[1]):
            v = ~(d << 1) if d < 0 else d << 1
            while v >= 0x20:
                out.append(chr((0x20 | (v & 0x1F)) + 63))
                v >>= 5
            out.append(chr(v + 63))
        prev = cur
    return "".join(out)
