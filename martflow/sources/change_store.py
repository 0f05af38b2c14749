"""The change feed, parsed once and kept by business table.

A store is one folder. Its records lie under their outcome and, if usable,
under the table they change, so that a job reads the tables that it needs and
nothing else. Records that no job can use stay there as they came, with the
reason. A run adds only records that the store does not have yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martflow import settings
from martflow.functions.json_text import parsed_ok, with_parsed
from martflow.sources.changes import CHANGE_SCHEMA, POSITION, STORED_TABLE

STORED = "stored"

_SCHEMA = ("topic_partition int, topic_offset bigint, arrived_at timestamp, database string, table_name string, type string, ts bigint, "
           f"data map<string,string>, old map<string,string>, value string, outcome string, {STORED_TABLE} string")


def sorted_out(topic: DataFrame, database: str = settings.DATABASE) -> DataFrame:
    """Every record with its parsed change and ``outcome``: ``stored``, or the first reason why it is of no use.

    ``value`` is the record's text where it is not stored.
    """
    # Tasks get records of few tables each, so that a table ends up in few files.
    named = F.regexp_extract("value", r'"table"\s*:\s*"(\w*)"', 1)
    spread = topic.select(*POSITION, "arrived_at", "value").withColumn("_named", named).hint("rebalance", "_named").drop("_named")
    parsed = with_parsed(spread, "value", CHANGE_SCHEMA)
    change = F.col("_p.r")
    outcome = (F.when(F.col("value").isNull(), "empty")
               .when(~parsed_ok(F.col("_p")) | change.isNull(), "not_object")
               .when(~change["database"].eqNullSafe(F.lit(database)), "other_database")
               .when(change["table"].isNull(), "no_table")
               .when(change["data"].isNull() | (F.size(change["data"]) == 0), "no_data").otherwise(STORED))
    found = parsed.select(*POSITION, "arrived_at", "value", outcome.alias("outcome"), change.alias("c"))
    usable = F.col("outcome") == STORED
    return found.select(*POSITION, "arrived_at", F.col("c.database").alias("database"),
                        F.when(F.col("outcome") != "not_object", F.col("c.table")).alias("table_name"), F.col("c.type").alias("type"),
                        F.col("c.ts").alias("ts"), F.when(usable, F.col("c.data")).alias("data"), F.when(usable, F.col("c.old")).alias("old"),
                        F.when(~usable, F.col("value")).alias("value"), "outcome", F.when(usable, F.col("c.table")).alias(STORED_TABLE))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All records of a store, usable or not."""
    return spark.read.schema(_SCHEMA).parquet(path)


def add_changes(topic: DataFrame, path: str, database: str = settings.DATABASE) -> DataFrame:
    """Add the topic's records to the store at ``path``, but for those that it has, and return all it then holds.

    Files appear together when the write ends, so a run that was cut short
    leaves nothing behind and is run again.
    """
    spark = topic.sparkSession
    try:
        known = spark.read.parquet(path).select(*POSITION)
    except AnalysisException:  # no store yet
        known = None
    fresh = topic if known is None else topic.join(known, POSITION, "left_anti")
    sorted_out(fresh, database).write.mode("append").partitionBy("outcome", STORED_TABLE).parquet(path)
    return read_store(spark, path)


def stored_feed(store: DataFrame) -> DataFrame:
    """The usable changes of a store, with the columns of a parsed feed; slices of one table read only its files."""
    return store.filter(F.col("outcome") == STORED).drop("outcome", "value")


def store_report(store: DataFrame) -> DataFrame:
    """Per table and outcome: how many records there are, and when the first and last arrived."""
    return (store.groupBy("table_name", "outcome")
            .agg(F.count("*").alias("records"), F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival")))
