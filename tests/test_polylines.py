import json
import random
import tracemalloc

import pyarrow as pa

from tidewater.functions.geo import decode_polyline, decode_polylines, encode_polyline, polyline_problem
from tidewater.plans.routes import route_failures


def _one_by_one(text):
    try:
        points = decode_polyline(text)
    except ValueError:
        return None
    return None if points is None else [{"lat": lat, "lon": lon} for lat, lon in points]


def test_columns_decode_like_single_polylines(monkeypatch):
    rng = random.Random(4)
    texts = [encode_polyline([(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(rng.randrange(9))]) for _ in range(300)]
    # made-up damage: cut texts, an odd count of numbers, other characters, a very long number
    texts += [None, "", "_", "_p~iF", texts[1][:-1], "é?", "!!", "_p~iF~ps|U ", "~" * 20 + "??", "__p~iF~ps|U"]
    rng.shuffle(texts)
    monkeypatch.setattr("tidewater.functions.geo.POLYLINE_BYTES", 500)
    for column in (pa.array(texts), pa.array(texts).slice(7, 90), pa.array([None, None], pa.string()), pa.array([], pa.string())):
        assert decode_polylines(column).to_pylist() == [_one_by_one(t) for t in column.to_pylist()]


def test_decoding_makes_no_object_for_every_vertex():
    column = pa.array([encode_polyline([(i / 1e3, -i / 1e3) for i in range(2000)])] * 500)
    tracemalloc.start()
    assert len(decode_polylines(column).flatten()) == 1_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_failures_name_damaged_geometries(spark, tmp_path):
    # made-up route bodies
    good, cut, empty = encode_polyline([(1.0, 2.0), (1.5, 2.5)]), "_p~iF", ""
    bodies = [json.dumps({"routes": [{"geometry": g}]}) for g in (good, cut, empty, None)] + ["{", '{"error": "x"}', '{"routes": []}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "route_id long, body string")
    rows.write.parquet(f"{tmp_path}/route_responses.parquet")
    assert dict(map(tuple, route_failures(spark, str(tmp_path)).collect())) == {
        1: "undecodable geometry", 2: "empty geometry", 3: "no geometry", 4: "malformed json", 5: "error response", 6: "no routes"}


def test_problems_are_told_without_decoding(spark, tmp_path):
    whole = encode_polyline([(35.1, -139.2), (-35.2, 139.3)])
    # made-up damage: cut texts, an odd count of numbers, other characters, a line break at the end
    texts = [None, "", "_", "_p~iF", whole, whole[:-1], "é?", "??é", "!!", whole + " ", whole + "\n", whole + "^\n", "~" * 20 + "??"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in rows.select("i", polyline_problem(rows.text).alias("problem")).collect():
        assert (r["problem"] is None) == bool(_one_by_one(texts[r["i"]])), texts[r["i"]]
    spark.createDataFrame([(1, "{}")], "route_id long, body string").write.parquet(f"{tmp_path}/route_responses.parquet")
    plan = route_failures(spark, str(tmp_path))._jdf.queryExecution().toString()
    assert "ArrowEvalPython" not in plan.split("== Physical Plan ==")[1]
