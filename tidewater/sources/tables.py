"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across
files and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROOM_COLUMNS = ["updated_on", "building_image", "address", "station_walk", "building_age",
                "floors", "floor_plan_image", "rent", "admin_fee", "deposit", "key_money",
                "layout", "area", "detail_url", "favourite"]

SCHEMAS: dict[str, T.StructType] = {
    "api_responses": _struct(("response_id", _L), ("endpoint", _S), ("query", _S), ("page", _I),
                             ("requested_at", _TS), ("status", _I), ("body", _S)),
    "listing_pages": _struct(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("status", _I),
                             ("html", _S)),
    "room_history": _struct(*[(c, _B if c == "favourite" else _S) for c in ROOM_COLUMNS]),
    "ad_responses": _struct(("user_id", _L), ("gender", _S), ("age", _D),
                            ("estimated_salary", _D), ("purchased", _I)),
    "flower_measurements": _struct(("flower_id", _L), ("sepal_length", _D), ("sepal_width", _D),
                                   ("petal_length", _D), ("petal_width", _D), ("species", _S)),
    "route_responses": _struct(("route_id", _L), ("origin_name", _S), ("origin_lat", _D),
                               ("origin_lon", _D), ("dest_name", _S), ("dest_lat", _D),
                               ("dest_lon", _D), ("requested_at", _TS), ("body", _S)),
    "postal_directory": _struct(("zipcode", _S), ("prefcode", _S), ("address1", _S),
                                ("address2", _S), ("address3", _S)),
    "account_records": _struct(("record_id", _L), ("fetched_at", _TS), ("payload", _S)),
    "social_users": _struct(("user_id", _L), ("screen_name", _S), ("display_name", _S),
                            ("email", _S), ("created_at", _TS), ("followers_count", _L)),
    "follows": _struct(("user_id", _L), ("followed_id", _L), ("followed_at", _TS)),
    "posts": _struct(("post_id", _L), ("author_id", _L), ("posted_at", _TS), ("ingested_at", _TS),
                     ("lang", _S), ("text", _S), ("entities", _S), ("reply_to_post_id", _L)),
    "chat_log": _struct(("session_id", _L), ("seq", _L), ("role", _S), ("content", _S),
                        ("sent_at", _TS)),
    "search_pages": _struct(("answer_id", _L), ("search_id", _L), ("query", _S), ("page", _I),
                            ("requested_at", _TS), ("status", _I), ("body", _S)),
    "customer": _struct(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
                        ("c_mktsegment", _S)),
    "orders": _struct(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
                      ("o_totalprice", _D), ("o_orderdate", T.TimestampNTZType()),
                      ("o_orderpriority", _S)),
    "lineitem": _struct(("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L),
                        ("l_linenumber", _I), ("l_quantity", _D), ("l_extendedprice", _D),
                        ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S),
                        ("l_linestatus", _S), ("l_shipdate", T.TimestampNTZType())),
    "documents": _struct(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S),
                         ("n_chars", _L)),
    "embeddings": _struct(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())),
                          ("label", _I)),
    "pages": _struct(("page_id", _L), ("url", _S), ("html", _S)),
    "conversations": _struct(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, with_position: bool = False) -> DataFrame:
    """Read table ``name`` below ``base`` with its declared schema.

    ``with_position`` adds ``_file`` and ``_row`` (the Parquet row index within
    its file), which together give each row's stored order independent of how
    the scan was split into tasks.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base, name))
    if with_position:
        df = df.withColumns({"_file": F.col("_metadata.file_path"),
                             "_row": F.col("_metadata.row_index")})
    return df


def stored_order() -> list[Column]:
    """Sort keys reproducing stored order for a frame read ``with_position``."""
    return [F.col("_file").asc(), F.col("_row").asc()]
