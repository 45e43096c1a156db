"""From raw documents to token files: the corpus stages in order.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder whose other tables it may read.  ``run`` writes every
stage's result to the shared folder and reads it back for the next, so a lost
executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import toxicity
from tidewater.llm.decontamination import find_benchmark_passages
from tidewater.llm.jaccard import link_near_copies
from tidewater.llm.jobs import held_out, vocabulary_path
from tidewater.llm.mixing import mix_sources
from tidewater.llm.tokens import read_token_files, read_vocabulary, write_token_files
from tidewater.session import work_path
from tidewater.sources.tables import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` under a key that only equal rows share, as ids may repeat or be missing."""
    missing = [F.col(name).isNull() for name in docs.columns]
    return docs.withColumn("_key", F.xxhash64(*docs.columns, *missing))


def _by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the key in place of the id, so that an operator's result tells rows apart."""
    return _keyed(docs).withColumn("doc_id", F.col("_key")).drop("_key")


def _repeat(docs: DataFrame, times: DataFrame) -> DataFrame:
    """Every distinct row of ``docs`` as often as ``times`` (_key, _times) says; rows not in it are left out."""
    return (_keyed(docs).join(times.where("_times > 0"), "_key").dropDuplicates(["_key"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times").cast("long"))))
            .select(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of at least 0.7."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    A document without an id is kept only if none of its group has one.
    Documents without words have no copies and all stay.
    """
    ids = _keyed(docs).select("_key", F.col("doc_id").alias("_id")).distinct()
    linked = link_near_copies(_by_key(docs)).withColumnRenamed("doc_id", "_key").join(ids, "_key")
    kept = linked.groupBy("component_id").agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("_first"),
        F.when(F.max("n_shingles") > 0, 1).otherwise(F.count("*")).alias("_times"))
    return _repeat(docs, kept.select("_first._key", "_times"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    clean = find_benchmark_passages(_by_key(docs), benchmark).where("n_hit = 0")
    return _repeat(docs, clean.groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("_times")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    mixed = mix_sources(_by_key(docs))
    return _repeat(docs, mixed.groupBy(F.col("doc_id").alias("_key")).agg(F.sum("copies").alias("_times")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files; one row per stored document as read back."""
    folder = work_path(spark, "corpus_tokens", sf_dir)
    return read_token_files(write_token_files(docs, read_vocabulary(vocabulary_path()), folder))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_path(spark, "corpus_pipeline", sf_dir, uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
