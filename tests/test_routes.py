import math
import random

from tidewater.operators.spatial import points_near_paths
from tidewater.plans.routes import route_vertex_extract, shops_near_routes
from tidewater.plans.shops import shop_points

POINTS = "point_id string, lat double, lon double"
PATHS = "path_id long, path array<struct<lat:double,lon:double>>"


def _distance(lat, lon, path):
    """Shortest distance from a point to a path, piece by piece."""
    flat = [(111.195 * math.cos(math.radians(lat)) * (x - lon), 111.195 * (y - lat)) for y, x in path]
    best = min(math.hypot(*p) for p in flat)
    for (ax, ay), (bx, by) in zip(flat, flat[1:]):
        dx, dy = bx - ax, by - ay
        if dx or dy:
            t = min(max(-(ax * dx + ay * dy) / (dx * dx + dy * dy), 0), 1)
            best = min(best, math.hypot(ax + t * dx, ay + t * dy))
    return best


def _pairs(paths, points, radius):
    return {(i, p): d for i, path in paths.items() for p, lat, lon in points if (d := _distance(lat, lon, path)) <= radius}


def _same(got, want):
    got = {(r[0], r[1]): r[2] for r in got}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)


def test_points_near_paths_equal_all_distances(spark):
    rng = random.Random(3)
    # made-up places, with long pieces, repeated vertices, lone vertices and high latitudes
    points = [(f"p{i}", rng.uniform(*rng.choice([(-3, 3), (60, 72), (88, 90)])), rng.uniform(-5, 5)) for i in range(600)]
    paths = {1: [(0.0, -5.0), (0.0, 5.0)], 2: [(-3.0, -5.0), (3.0, 5.0)], 3: [(1.0, 1.0)], 4: [(2.0, 2.0)] * 3,
             5: [(-3.0, 0.0), (90.0, 0.5)], 6: [(89.0, -5.0), (89.5, 5.0)]}
    paths |= {i: [(rng.uniform(-3, 72), rng.uniform(-5, 5)) for _ in range(4)] for i in range(7, 20)}
    frames = spark.createDataFrame([*paths.items(), (99, [])], PATHS), spark.createDataFrame(points, POINTS)
    for radius in (0.0, 3.0, 40.0):
        _same(points_near_paths(*frames, radius).collect(), _pairs(paths, points, radius))
    assert points_near_paths(frames[0].limit(0), frames[1], 5).isEmpty()


def test_shops_near_stored_routes(spark, base):
    paths = {}
    for r in route_vertex_extract(spark, base).orderBy("route_id", "seq").collect():
        paths.setdefault(r["route_id"], []).append((r["lat"], r["lon"]))
    points = [tuple(r) for r in shop_points(spark, base).collect()]
    want = _pairs(dict(list(paths.items())[:400]), points, 5.0)
    got = [r for r in shops_near_routes(spark, base).collect() if r["route_id"] in list(paths)[:400]]
    _same(got, want)
    assert want


def test_path_pieces_are_never_gathered_for_a_broadcast(spark):
    paths = spark.range(5).selectExpr("id as path_id", "array(struct(0D as lat, 0D as lon), struct(9D as lat, 9D as lon)) as path")
    points = spark.createDataFrame([("p", 1.0, 1.0)], POINTS)
    near = points_near_paths(paths, points, 5.0)
    assert near.count() == 5
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
