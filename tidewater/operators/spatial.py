"""Points near paths, found through a grid as wide as the search radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KM_PER_DEGREE = 111.195
LEAST_CELL_KM = 0.1


def _segments(path: Column) -> Column:
    """The straight pieces of a path of (lat, lon) vertices; a lone vertex is a piece of length zero."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(path) - 2, F.lit(0))), lambda i: F.struct(
        F.get(path, i).alias("a"), F.coalesce(F.get(path, i + 1), F.get(path, i)).alias("b")))


def _cell_width(row: Column, height: float, cell_km: float) -> Column:
    """Degrees of longitude that span a cell's width anywhere in a row of cells."""
    farthest = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * height, F.lit(90.0))
    return F.lit(cell_km / KM_PER_DEGREE) / F.greatest(F.cos(F.radians(farthest)), F.lit(1e-6))


def _distance_km(lat: Column, lon: Column, a: Column, b: Column) -> Column:
    """Distance from a point to a straight piece, on a plane around the point."""
    def plane(p: Column) -> tuple[Column, Column]:
        return KM_PER_DEGREE * F.cos(F.radians(lat)) * (p["lon"] - lon), KM_PER_DEGREE * (p["lat"] - lat)

    (ax, ay), (bx, by) = plane(a), plane(b)
    dx, dy = bx - ax, by - ay
    square = dx * dx + dy * dy
    along = F.when(square > 0, F.least(F.greatest(-(ax * dx + ay * dy) / square, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    return F.hypot(ax + along * dx, ay + along * dy)


def points_near_paths(paths: DataFrame, points: DataFrame, radius_km: float) -> DataFrame:
    """Every path (path_id, path) with every point (point_id, lat, lon) within ``radius_km`` of it.

    ``path`` is an array of (lat, lon) structs.  Returns path_id, point_id and
    distance_km, the shortest distance to any place on the path.

    The grid has rows of equal latitude and, in each row, cells that are nowhere
    narrower than the radius.  A point lies in one cell.  A piece of a path is
    sent to all cells it comes near: row by row, it covers the longitudes of its
    part within that row and the radius around it.  Long pieces thus reach every
    cell they cross, and a pair meets once.  Both sides are shuffled, as pieces in
    their cells take far more room than the paths whose size Spark knows.  A crowded
    cell is an ordinary skewed join key, which adaptive execution splits.
    """
    cell_km = max(radius_km, LEAST_CELL_KM)
    height = cell_km / KM_PER_DEGREE
    pieces = paths.where(F.size("path") > 0).select("path_id", F.explode(_segments(F.col("path"))).alias("s"))
    a, b = F.col("s.a"), F.col("s.b")
    south, north = F.least(a["lat"], b["lat"]), F.greatest(a["lat"], b["lat"])
    rows = pieces.withColumn("cy", F.explode(F.sequence(F.floor(south / height) - 1, F.floor(north / height) + 1)))

    def lon_at(lat: Column) -> Column:
        """Longitude where the piece has this latitude, or where it comes closest to it."""
        share = F.when(a["lat"] != b["lat"], (lat - a["lat"]) / (b["lat"] - a["lat"])).otherwise(0.0)
        return a["lon"] + F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (b["lon"] - a["lon"])

    level = a["lat"] == b["lat"]
    ends = (F.when(level, a["lon"]).otherwise(lon_at((F.col("cy") - 1) * height)),
            F.when(level, b["lon"]).otherwise(lon_at((F.col("cy") + 2) * height)))
    width = _cell_width(F.col("cy"), height, cell_km)
    cells = F.sequence(F.floor(F.least(*ends) / width - 1.000001), F.floor(F.greatest(*ends) / width + 1.000001))
    near = rows.withColumn("cx", F.explode(cells))
    placed = points.withColumn("cy", F.floor(F.col("lat") / height)) \
        .withColumn("cx", F.floor(F.col("lon") / _cell_width(F.col("cy"), height, cell_km)))
    distance = _distance_km(F.col("lat"), F.col("lon"), a, b).alias("distance_km")
    return (near.hint("merge").join(placed, ["cy", "cx"]).select("path_id", "point_id", distance)
            .where(F.col("distance_km") <= radius_km)
            .groupBy("path_id", "point_id").agg(F.min("distance_km").alias("distance_km")))
