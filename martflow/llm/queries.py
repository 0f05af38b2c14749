"""Corpus jobs over a folder of stored tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.chat_format import chat_texts
from martflow.llm.contamination import benchmark_leaks
from martflow.llm.embedding_links import embedding_links
from martflow.llm.fill_in_middle import fill_in_middle_digests
from martflow.llm.language_model import text_scores
from martflow.llm.line_dedup import remove_repeated_passages
from martflow.llm.manifest import verified_documents, with_small_letters
from martflow.llm.mixing import mixing_rates
from martflow.llm.near_duplicates import near_duplicates
from martflow.llm.quality import quality_scores
from martflow.llm.secrets import find_secrets
from martflow.llm.sharding import shard_documents


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the multi-line passages that stand earlier in the corpus."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and the one document to keep of each."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents quote, with place and similarity."""
    return benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def language_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to read each document so that small languages gain weight."""
    docs = _table(spark, tables_dir, "documents")
    return mixing_rates(docs, docs.select("doc_id", "lang"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between nearly parallel embeddings of one label, and their groups."""
    return embedding_links(_table(spark, tables_dir, "embeddings"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of the corpus."""
    return text_scores(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, told apart by how many sources have them."""
    return find_secrets(_table(spark, tables_dir, "documents"))


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that is not the beginning of another, as one text."""
    return chat_texts(_table(spark, tables_dir, "conversations"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with copies of a text side by side."""
    return shard_documents(_table(spark, tables_dir, "documents"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document as rearranged for filling in the middle, and as rebuilt from that."""
    return fill_in_middle_digests(_table(spark, tables_dir, "documents"))


def documents_against_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked against the manifest, where one in five arrives with its capitals lost."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return verified_documents(_table(spark, tables_dir, "documents"), F.when(altered, with_small_letters(F.col("text"))).otherwise(F.col("text")))
