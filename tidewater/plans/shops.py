"""Shop-search responses: export, map clusters, shared addresses and request URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.geo import mercator_x, mercator_y
from tidewater.functions.urls import form_encode
from tidewater.functions.vectorized import vectorized
from tidewater.operators import records
from tidewater.session import work_path
from tidewater.sources.csv import read_csv, write_csv
from tidewater.sources.tables import read_table, table_path

_S = T.StringType()
# lat/lng are read as their JSON text and cast, so one odd value cannot
# invalidate a whole response.
SHOP = T.StructType([T.StructField(c, _S) for c in ["id", "name", "address", "wifi", "lat", "lng"]])
SHOP_BODY = T.StructType([T.StructField("results", T.StructType([
    T.StructField("shop", T.ArrayType(SHOP))]))])
EXPORT_SCHEMA = T.StructType([T.StructField("response_id", T.LongType()),
                              T.StructField("position", T.IntegerType()),
                              T.StructField("name", _S), T.StructField("address", _S),
                              T.StructField("wifi", _S)])


def shop_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per shop element of every usable shop_search response."""
    resp = (read_table(spark, base, "api_responses").filter(F.col("endpoint") == "shop_search")
            .dropDuplicates(["response_id"]))
    parsed = resp.withColumn("doc", records.parse_object(F.col("body"), SHOP_BODY)).filter(
        records.response_problem(F.col("status"), F.col("body"), F.col("doc")).isNull())
    exploded = records.explode_elements(parsed.select("response_id", "requested_at", "doc"),
                                        F.col("doc.results.shop"), "position", "s")
    return exploded.select("response_id", "requested_at", F.col("position").cast("int"), "s.*")


def shop_search_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export name, address and wifi of every shop as CSV and return the rows read back."""
    out = out or work_path(spark, "shop_search_export", table_path(base, "api_responses"))
    rows = shop_rows(spark, base).select("response_id", "position", "name", "address", "wifi")
    write_csv(rows, out)
    return read_csv(spark, out, EXPORT_SCHEMA)


def shop_points(spark: SparkSession, base: str) -> DataFrame:
    """One located point per distinct shop id, from its latest response copy."""
    shops = shop_rows(spark, base).withColumn("lat_d", F.col("lat").try_cast("double")) \
        .withColumn("lng_d", F.col("lng").try_cast("double")) \
        .filter(F.col("id").isNotNull() & F.col("lat_d").isNotNull() & F.col("lng_d").isNotNull())
    key = F.struct(F.col("requested_at"), (-F.col("response_id")).alias("r"), (-F.col("position")).alias("p"))
    return shops.groupBy("id").agg(F.max_by(F.struct("lat_d", "lng_d"), key).alias("pt")) \
        .select("id", F.col("pt.lat_d").alias("lat"), F.col("pt.lng_d").alias("lon"))


def shop_marker_clusters(spark: SparkSession, base: str, zooms: list[int] | None = None,
                         cell_pixels: int = 80) -> DataFrame:
    """Marker clusters per zoom level: 80-pixel Web-Mercator cells with count and centroid."""
    zooms = list(range(0, 19)) if zooms is None else zooms
    pts = shop_points(spark, base).withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
    cells = pts.select("zoom", "lat", "lon",
                       F.floor(mercator_x(F.col("lon"), F.col("zoom")) / cell_pixels).alias("cx"),
                       F.floor(mercator_y(F.col("lat"), F.col("zoom")) / cell_pixels).alias("cy"))
    return cells.groupBy("zoom", "cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")) \
        .select(F.col("zoom").cast("int"), F.col("cx").cast("long"), F.col("cy").cast("long"), "n", "lat", "lon")


def _nfkc_strip(col):
    import unicodedata
    return col.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip())


def shop_address_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Addresses (NFKC, edge white space removed) held by two or more distinct shops."""
    shops = shop_rows(spark, base).filter(F.col("id").isNotNull() & F.col("address").isNotNull())
    norm = vectorized(_nfkc_strip, "string")(F.col("address"))
    pairs = shops.select(norm.alias("norm_address"), "id").dropDuplicates()
    counted = pairs.groupBy("norm_address").agg(F.count(F.lit(1)).alias("n_shops"))
    shared = pairs.join(counted.filter(F.col("n_shops") >= 2), "norm_address")
    return shared.groupBy("norm_address", "n_shops").agg(F.array_sort(F.collect_list("id")).alias("shop_ids"))


def request_url(spark: SparkSession, base: str, url_base: str = "https://api.example.jp/search") -> DataFrame:
    """The request URL of every stored search response, rebuilt from its parameters."""
    resp = read_table(spark, base, "api_responses").select("response_id", "endpoint", "query", "page") \
        .dropDuplicates(["response_id"])
    name = F.when(F.col("endpoint") == "item_search", F.lit("keyword")).otherwise(F.lit("area"))
    query = F.concat(F.lit("format=json&"), name, F.lit("="), form_encode(F.col("query")),
                     F.lit("&page="), F.col("page").cast("string"))
    return resp.select("response_id", F.concat(F.lit(url_base.rstrip("/") + "/"), F.col("endpoint"),
                                               F.lit("?"), query).alias("url"))


# ---- reference SQL (DuckDB) ---------------------------------------------

SHOP_ROWS_SQL = """
resp AS (SELECT response_id, min(body) AS body, min(requested_at) AS requested_at FROM api_responses
         WHERE endpoint = 'shop_search' AND status = 200 GROUP BY response_id),
u AS (SELECT * FROM resp WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
arr AS (SELECT response_id, requested_at, json_extract(body, '$.results.shop') AS shops FROM u
        WHERE json_type(json_extract(body, '$.results.shop')) = 'ARRAY'),
pos AS (SELECT response_id, requested_at, shops, unnest(range(json_array_length(shops)::BIGINT)) AS position FROM arr),
shop_rows AS (SELECT response_id, requested_at, CAST(position AS INTEGER) AS position,
    json_extract_string(shops, '$[' || position || '].id') AS id,
    json_extract_string(shops, '$[' || position || '].name') AS name,
    json_extract_string(shops, '$[' || position || '].address') AS address,
    json_extract_string(shops, '$[' || position || '].wifi') AS wifi,
    TRY_CAST(json_extract_string(shops, '$[' || position || '].lat') AS DOUBLE) AS lat,
    TRY_CAST(json_extract_string(shops, '$[' || position || '].lng') AS DOUBLE) AS lng
  FROM pos)"""

SHOP_SEARCH_EXPORT_SQL = f"WITH {SHOP_ROWS_SQL} SELECT response_id, position, name, address, wifi FROM shop_rows"

SHOP_MARKER_CLUSTERS_SQL = f"""WITH {SHOP_ROWS_SQL},
pts AS (SELECT id, lat, lng FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, response_id ASC, position ASC) AS rn
          FROM shop_rows WHERE id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL) WHERE rn = 1),
z AS (SELECT id, lat, lng, zoom, 256.0 * pow(2.0, zoom) AS w FROM pts, range(0, 19) t(zoom)),
c AS (SELECT zoom, lat, lng,
             CAST(floor((lng + 180.0) / 360.0 * w / 80) AS BIGINT) AS cx,
             CAST(floor((1.0 - ln(tan(radians(lat)) + 1.0 / cos(radians(lat))) / pi()) / 2.0 * w / 80) AS BIGINT) AS cy
      FROM z)
SELECT CAST(zoom AS INTEGER) AS zoom, cx, cy, count(*) AS n, avg(lat) AS lat, avg(lng) AS lon FROM c GROUP BY ALL"""
