"""Streaming ingest: item responses, listing pages and hourly post counts.

Each job reads newly landed Parquet files of a table, processes every
micro-batch with the same DataFrame code as the batch job.  Items are added by
key, so none is stored twice.  Other output goes into a folder named by the
batch id: a replayed batch (after a restart) overwrites its own folder, and
readers de-duplicate by the output key.  So the final result neither loses nor duplicates rows whatever the
arrival order or batch boundaries.  Progress and operator state live in the
checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import utc_date
from tidewater.plans import items as item_jobs
from tidewater.plans import listings
from tidewater.session import work_path
from tidewater.sources.landing import append_missing
from tidewater.sources.tables import SCHEMAS, table_path


def file_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or one file) with ``table``'s schema.

    A batch takes all files that have arrived, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # as a pattern the path may name a single file, which a stream refuses otherwise
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _write_batch(df: DataFrame, path: str, batch_id: int, partition: list[str] | None = None) -> None:
    writer = df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic")
    cols = (partition or []) + ["batch"]
    writer.partitionBy(*cols).parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---- item responses -------------------------------------------------------

def ingest_item_stream(spark: SparkSession, path: str, out: str, files_per_batch: int | None = None) -> None:
    """Run the item ingest over every file not yet processed (until caught up)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_missing(item_jobs.item_rows(batch), f"{out}/items", ["response_id", "position"])
        _write_batch(item_jobs.quarantine(batch), f"{out}/quarantine", batch_id)

    stream = file_stream(spark, path, "api_responses", files_per_batch)
    _run(stream.writeStream.foreachBatch(sink), f"{out}/_checkpoint")


def ingested_items(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/items").select(*item_jobs.ITEM_COLUMNS)


def item_response_stream_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "item_response_stream", table_path(base, "api_responses"))
    ingest_item_stream(spark, table_path(base, "api_responses"), out)
    return ingested_items(spark, out)


# ---- listing pages --------------------------------------------------------

STREAM_ROOM_COLUMNS = ["page_id", "room_pos", "updated_on", "address", "station_walk", "rent", "admin_fee",
                       "layout", "area", "detail_url", "favourite"]


def ingest_listing_stream(spark: SparkSession, path: str, out: str, files_per_batch: int | None = None) -> None:
    """Extract rooms from newly fetched pages and append them to the dated history."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        pages = batch.filter(F.col("status") == 200).select("page_id", "html", "fetched_at")
        days = pages.select("page_id", F.date_format(utc_date("fetched_at"), "yyyy/MM/dd").alias("updated_on"))
        # Parse each page once: rooms and page errors are written together, then split.
        staged = f"{out}/_extracted/batch={batch_id}"
        listings.extract_rooms(pages).join(days, "page_id").write.mode("overwrite").parquet(staged)
        extracted = batch.sparkSession.read.parquet(staged)
        rooms = listings.stamp(extracted.filter(F.col("error").isNull()), F.col("updated_on"))
        _write_batch(rooms.withColumn("snapshot_date", F.to_date("updated_on", "yyyy/MM/dd")),
                     f"{out}/history", batch_id, ["snapshot_date"])
        _write_batch(extracted.filter(F.col("error").isNotNull()).select("page_id", "error"),
                     f"{out}/page_errors", batch_id)

    stream = file_stream(spark, path, "listing_pages", files_per_batch)
    _run(stream.writeStream.foreachBatch(sink), f"{out}/_checkpoint")


def listing_history(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/history")
    return rows.dropDuplicates(["page_id", "room_pos"]).select(*STREAM_ROOM_COLUMNS)


def listing_stream_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "listing_stream", table_path(base, "listing_pages"))
    ingest_listing_stream(spark, table_path(base, "listing_pages"), out)
    return listing_history(spark, out)


# ---- hourly post counts ---------------------------------------------------

def count_posts_stream(spark: SparkSession, path: str, out: str, lateness: str = "11 days",
                       files_per_batch: int | None = None) -> None:
    """Running distinct-post counts per author and posting hour.

    Redelivered posts are dropped by post_id within the lateness bound
    (``dropDuplicatesWithinWatermark``) and the counts are kept in checkpointed
    state; each batch emits the updated running counts.
    """
    posts = file_stream(spark, path, "posts", files_per_batch)
    counts = (posts.withWatermark("posted_at", lateness)
              .dropDuplicatesWithinWatermark(["post_id"])
              .groupBy("author_id", F.window("posted_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_posts"))
              .select("author_id", F.col("w.start").alias("hour"), "n_posts"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/counts", batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest running count of every (author, hour)."""
    rows = spark.read.parquet(f"{out}/counts")
    return rows.groupBy("author_id", "hour").agg(F.max_by("n_posts", "batch").alias("n_posts"))


def posts_stream_hourly_counts(spark: SparkSession, base: str, lateness: str = "11 days",
                               out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "posts_stream_hourly", table_path(base, "posts"))
    count_posts_stream(spark, table_path(base, "posts"), out, lateness)
    return hourly_counts(spark, out)


ITEM_RESPONSE_STREAM_INGEST_SQL = item_jobs.PRODUCT_SEARCH_INGEST_SQL

POSTS_STREAM_HOURLY_COUNTS_SQL = """
SELECT author_id, date_trunc('hour', posted_at) AS hour, count(DISTINCT post_id) AS n_posts
FROM posts GROUP BY ALL"""
