"""Jobs over the order tables: line pricing and customers with their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

PRICE_LABEL = "金額："  # "amount: "


def line_total(spark: SparkSession, base: str, unit_price: int = 150) -> DataFrame:
    """Unit price times each line's whole quantity, with a display label.

    A fractional or NULL quantity gives NULL (no rounding).
    """
    li = read_table(spark, base, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity")
    q = F.col("l_quantity")
    quantity = F.when(q.isNotNull() & (q == F.floor(q)), q.try_cast("long"))
    total = quantity * F.lit(unit_price)
    return li.select("l_orderkey", "l_linenumber", quantity.alias("quantity"), total.alias("total"),
                     F.concat(F.lit(PRICE_LABEL), total.cast("string")).alias("label"))


def parent_child_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its customer's fields; unmatched orders and customers give nothing."""
    cust = read_table(spark, base, "customer").select("c_custkey", "c_name", "c_mktsegment")
    orders = read_table(spark, base, "orders").select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    joined = orders.join(cust, orders.o_custkey == cust.c_custkey, "inner")
    return joined.select("c_custkey", "c_name", "c_mktsegment", "o_orderkey",
                         F.col("o_orderdate").cast("timestamp").alias("o_orderdate"), "o_totalprice")


def artifact_names(spark: SparkSession, base: str, page: int = 0) -> DataFrame:
    """File, folder, page and text names of every stored document file."""
    from tidewater.functions.names import page_name, strip_suffix
    docs = read_table(spark, base, "documents").select("doc_id").dropDuplicates(["doc_id"])
    file_name = F.concat(F.lit("doc_"), F.col("doc_id").cast("string"), F.lit(".pdf"))
    folder = strip_suffix(file_name, ".pdf")
    return docs.select("doc_id", file_name.alias("file_name"), folder.alias("folder"),
                       page_name(folder, F.lit(page)).alias("page_name"),
                       F.concat(folder, F.lit(".txt")).alias("text_name"))


LINE_TOTAL_SQL = f"""
SELECT l_orderkey, l_linenumber,
       CASE WHEN l_quantity = floor(l_quantity) THEN CAST(l_quantity AS BIGINT) END AS quantity,
       CASE WHEN l_quantity = floor(l_quantity) THEN CAST(l_quantity AS BIGINT) * 150 END AS total,
       CASE WHEN l_quantity = floor(l_quantity) THEN '{PRICE_LABEL}' || CAST(CAST(l_quantity AS BIGINT) * 150 AS VARCHAR) END AS label
FROM lineitem"""

PARENT_CHILD_FLATTEN_SQL = """
SELECT c_custkey, c_name, c_mktsegment, o_orderkey, o_orderdate, o_totalprice
FROM orders JOIN customer ON o_custkey = c_custkey"""

ARTIFACT_NAMES_SQL = """
SELECT DISTINCT doc_id, 'doc_' || doc_id || '.pdf' AS file_name, 'doc_' || doc_id AS folder,
       'doc_' || doc_id || '_000.pdf' AS page_name, 'doc_' || doc_id || '.txt' AS text_name
FROM documents"""
