"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, base)`` and reads whole tables below ``base``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_path
from tidewater.sources.tables import table_path

from .cover_tree import link_embeddings
from .decontamination import find_benchmark_passages
from .jaccard import link_near_copies
from .mixing import mix_sources
from .phrases import mine_phrases
from .quality import score_quality
from .repeated_text import remove_repeated_text
from .secrets import RULES, find_secrets
from .sentence_runs import remove_repeated_passages
from .tokens import read_token_files, read_vocabulary, write_token_files
from .toxicity import REJECT, fit_toxicity, score_toxicity

VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def vocabulary_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the words that stand in benchmark items and a digest of those items."""
    found = find_benchmark_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items")


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents into token files and describe each document as read back from them."""
    folder = work_path(spark, "token_files", table_path(base, "documents"))
    files = write_token_files(_table(spark, base, "documents"), read_vocabulary(vocabulary_path()), folder)
    return read_token_files(files)


def near_copy_components(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its number of word shingles and the group of near copies it belongs to."""
    return link_near_copies(_table(spark, base, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Labels of a third of the documents, by a checksum of their ids, are kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the probability that it is toxic, learned from two thirds of the labels."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT).cast("int").alias("predicted"), "passages")


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how much of it repeats strings found elsewhere, and a digest of what remains."""
    return remove_repeated_text(_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many secrets of each basic kind it holds and where all secrets stand."""
    names = F.array(*[F.lit(rule.kind) for rule in RULES])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{RULES[kind].kind}")

    basic = F.filter("spans", lambda s: s["kind"] < 3)
    return find_secrets(_table(spark, base, "documents")).select(
        "doc_id", *map(count, range(3)), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def embedding_components(spark: SparkSession, base: str) -> DataFrame:
    """Per embedding, its near duplicates and whether it stands for its group."""
    return link_embeddings(_table(spark, base, "embeddings"))


def repeated_sentence_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the passages that stand in an earlier document or place, and the text without them."""
    return remove_repeated_passages(_table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document, a quality score learned from overlapping rules."""
    return score_quality(_table(spark, base, "documents"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Per language, the phrases whose words stand together far more often than by chance."""
    return mine_phrases(_table(spark, base, "documents"))
