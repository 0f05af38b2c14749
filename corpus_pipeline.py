"""From raw documents to a training mix: five stages, each written before the next reads it.

A stage takes (spark, docs, tables_dir) and returns documents with the columns
it was given; the last one adds `rate`, how often to read each document.
`tables_dir` holds the `labels` and `benchmark` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.contamination import benchmark_leaks
from martflow.llm.line_dedup import remove_repeated_passages
from martflow.llm.mixing import mixing_rates
from martflow.llm.near_duplicates import near_duplicates
from martflow.llm.quality import good_documents
from martflow.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that stand earlier in the corpus; `n_chars` follows the text."""
    cut = remove_repeated_passages(docs).drop("removed_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_per_id(docs: DataFrame) -> DataFrame:
    """One row of each id; only the texts of repeated ids are moved for that."""
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class, and one row of each id."""
    docs = one_per_id(docs)
    dropped = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that quote benchmark items."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the rate at which to read each document; those with a rate of 0 go."""
    rates = mixing_rates(docs, docs.select("doc_id", "lang")).filter("rate > 0").select("doc_id", "rate").dropDuplicates(["doc_id"])
    return docs.join(rates, "doc_id").select(*docs.columns, "rate")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeats),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("mixing to target weights", mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
