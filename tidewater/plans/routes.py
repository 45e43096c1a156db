"""Stored route responses: decoded vertices, swapped paths and summary statistics."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.geo import decode_polylines, polyline_problem
from tidewater.operators import records
from tidewater.operators.spatial import points_near_paths
from tidewater.plans.shops import shop_points
from tidewater.session import reliable_checkpoint, ship_package, work_path
from tidewater.sources.tables import read_table, table_path

ROUTE_BODY = T.StructType([
    T.StructField("routes", T.ArrayType(T.StructType([
        T.StructField("summary", T.StructType([T.StructField("distance", T.DoubleType()),
                                               T.StructField("duration", T.DoubleType())])),
        T.StructField("geometry", T.StringType())]))),
    T.StructField("error", T.StringType()),
])
PATH_TYPE = T.ArrayType(T.StructType([T.StructField("lat", T.DoubleType()),
                                      T.StructField("lon", T.DoubleType())]))


def parsed_routes(spark: SparkSession, base: str) -> DataFrame:
    """Route responses with ``doc`` and ``problem`` (NULL when a first route exists)."""
    rr = read_table(spark, base, "route_responses")
    doc = records.parse_object(F.col("body"), ROUTE_BODY)
    problem = F.coalesce(
        records.json_problem(F.col("body"), F.col("doc")),
        F.when(F.col("doc.error").isNotNull(), F.lit("error response")),
        F.when(F.coalesce(F.size(F.col("doc.routes")), F.lit(0)) <= 0, F.lit("no routes")))
    return rr.withColumn("doc", doc).withColumn("problem", problem)


def _decode(encoded: pa.Array) -> pa.Array:
    return decode_polylines(encoded)


def decoded_paths(spark: SparkSession, base: str) -> DataFrame:
    """(route_id, path, problem): the first route's geometry decoded, in Arrow batches."""
    ship_package(spark)
    routes = parsed_routes(spark, base)
    geometry = F.get(F.col("doc.routes"), 0)["geometry"]
    problem = F.coalesce(F.col("problem"), polyline_problem(geometry))
    with_path = routes.withColumn("problem", problem).withColumn(
        "path", F.when(F.col("problem").isNull(), F.arrow_udf(_decode, PATH_TYPE)(geometry)))
    return with_path.select("route_id", "path", "problem")


def route_vertex_extract(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ordered (lat, lon) vertices of each usable route; failures are stored with a reason."""
    out = out or work_path(spark, "route_vertex_extract", table_path(base, "route_responses"))
    paths = reliable_checkpoint(decoded_paths(spark, base))
    paths.filter(F.col("problem").isNotNull()).select("route_id", F.col("problem").alias("reason")) \
        .write.mode("overwrite").parquet(f"{out}/failures")  # the same rows as route_failures
    good = paths.filter(F.col("problem").isNull())
    return good.select("route_id", F.posexplode("path").alias("seq", "v")) \
        .select("route_id", F.col("seq").cast("int"), "v.lat", "v.lon")


def route_failures(spark: SparkSession, base: str) -> DataFrame:
    """Route responses that yield no vertices, with the reason (error response, no
    routes, missing or undecodable geometry, malformed body)."""
    paths = decoded_paths(spark, base)
    return paths.filter(F.col("problem").isNotNull()).select("route_id", F.col("problem").alias("reason"))


def swap_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Each decoded path as [lon, lat] pairs in vertex order (no regrouping needed)."""
    good = decoded_paths(spark, base).filter(F.col("problem").isNull())
    return good.select("route_id", F.transform("path", lambda p: F.array(p["lon"], p["lat"])).alias("path"))


def route_summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per origin and destination name: usable routes and mean distance and duration."""
    routes = parsed_routes(spark, base).filter(
        records.json_problem(F.col("body"), F.col("doc")).isNull() & (F.size("doc.routes") > 0))
    first = F.get(F.col("doc.routes"), 0)["summary"]
    return routes.groupBy("origin_name", "dest_name").agg(
        F.count(F.lit(1)).alias("n_routes"), F.avg(first["distance"]).alias("avg_distance"),
        F.avg(first["duration"]).alias("avg_duration"))


def shops_near_routes(spark: SparkSession, base: str, radius_km: float = 5.0) -> DataFrame:
    """Shops within ``radius_km`` of any place on a stored route, with their distance from it."""
    paths = decoded_paths(spark, base).where("problem is null").select(F.col("route_id").alias("path_id"), "path")
    shops = shop_points(spark, base).withColumnRenamed("id", "point_id")
    # decoded once: the grid step reads every path several times
    near = points_near_paths(reliable_checkpoint(paths), shops, radius_km)
    return near.select(F.col("path_id").alias("route_id"), F.col("point_id").alias("shop_id"), "distance_km")


ROUTE_SUMMARY_STATS_SQL = """
WITH u AS (SELECT * FROM route_responses
           WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
v AS (SELECT * FROM u WHERE json_type(json_extract(body, '$.routes')) = 'ARRAY' AND json_array_length(json_extract(body, '$.routes')) > 0)
SELECT origin_name, dest_name, count(*) AS n_routes,
       avg(CAST(json_extract_string(body, '$.routes[0].summary.distance') AS DOUBLE)) AS avg_distance,
       avg(CAST(json_extract_string(body, '$.routes[0].summary.duration') AS DOUBLE)) AS avg_duration
FROM v GROUP BY ALL"""
