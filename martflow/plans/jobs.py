"""Batch writers for the jobs' outputs.

Writes are idempotent: a job run (or a streaming micro-batch) overwrites
exactly the partitions or the batch folder it produces, so a replay leaves the
stored result unchanged. Scratch and output roots come from arguments or
from the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.json_text import record_json


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables; a temporary one where a local session has none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return _local_root()


@cache
def _local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="martflow-")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run."""
    return f"{shared_root(spark)}/martflow/{name}/{uuid.uuid4().hex}"


def write_once(rows: DataFrame, name: str) -> DataFrame:
    """Rows that a job reads more than once, written to a new folder and read back."""
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def window_date(stt: str = "stt"):
    return F.to_date(F.substring(stt, 1, 10))


def write_summary_rows(summary: DataFrame, path: str, batch_id: int | str = 0) -> None:
    """Write one batch of summary rows under its window date ``dt`` and ``batch``.

    Batches of one day stand beside each other; a replayed batch replaces
    only its own rows.
    """
    (summary.withColumns({"dt": window_date(), "batch": F.lit(str(batch_id))}).hint("rebalance", "dt").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt", "batch").parquet(path))


def read_summary(spark: SparkSession, path: str, day: _dt.date | None = None) -> DataFrame:
    """Stored summary rows, of one ``day`` if given: only that day's folders are read."""
    rows = spark.read.parquet(path).drop("batch")
    return rows if day is None else rows.filter(F.col("dt") == F.lit(day))


def write_summary_table(spark: SparkSession, summary: DataFrame, name: str,
                        target: str | None = None, batch_id: int | str = 0) -> DataFrame:
    """Write ``summary`` to the summary store and return the stored table read back."""
    path = target or fresh_folder(spark, name)
    write_summary_rows(summary, path, batch_id)
    return read_summary(spark, path).select("dt", *summary.columns)


def write_batch_json(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Append ``df`` as JSON text records under ``path/batch=<id>``; a replayed batch id overwrites."""
    (df.select(record_json(*df.columns).alias("value")).write.mode("overwrite")
     .text(f"{path.rstrip('/')}/batch={batch_id}"))


def write_routed(routed: DataFrame, path: str, batch_id: int | str) -> None:
    """Write each routed row as JSON text under its ``sink_table`` folder."""
    (routed.select("sink_table", F.to_json("fields").alias("value")).write
     .mode("overwrite").partitionBy("sink_table").text(f"{path.rstrip('/')}/batch={batch_id}"))


# Facts whose records carry their row's id as key.
KEYED_TOPICS = ("dwd_trade_order_detail",)


def fact_records(facts: dict[str, DataFrame]) -> DataFrame:
    """Every fact row as a text record ``topic, record_key, record_value``; topic positions are left out."""
    parts = []
    for topic, rows in facts.items():
        key = record_json("id") if topic in KEYED_TOPICS else F.lit(None).cast("string")
        columns = [c for c in rows.columns if c not in ("topic_partition", "topic_offset")]
        parts.append(rows.select(F.lit(topic).alias("topic"), key.alias("record_key"), record_json(*columns).alias("record_value")))
    return reduce(DataFrame.unionByName, parts)


def publish_records(records: DataFrame, path: str | None = None, batch_id: int | str = 0, brokers: str | None = None) -> None:
    """Send text records to their topics on ``brokers``, else to one folder per topic under ``path``.

    In folders a replayed batch replaces its own records; a broker may see them again.
    """
    if brokers:
        (records.select("topic", F.col("record_key").alias("key"), F.col("record_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", brokers).save())
        return
    (records.withColumn("batch", F.lit(str(batch_id))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "batch").parquet(path))


def write_keyed(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write keyed-log records (``record_key``, ``record_value``) of one batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def write_dimensions(contents: DataFrame, path: str) -> None:
    """Store dimension rows by ``sink_table``; each written table is replaced whole."""
    (contents.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sink_table").parquet(path))


def sync_dimension_catalog(spark: SparkSession, tables: DataFrame, database: str, location: str) -> list[str]:
    """Create, drop and re-create dimension tables in the catalog to match the dimension rules.

    ``tables`` is the rule-derived list (``operators.routing.dimension_tables``):
    one row per table with its columns, key and the time of its latest rule
    create or update. A table is created when missing, dropped when its rule
    is gone, and dropped and re-created (empty) when its rule changed after
    the table was made. Tables are Parquet under ``location``, every column
    text. Returns the statements run. Only this small rule-derived list is
    read on the driver.
    """
    wanted = {r.sink_table: r for r in tables.collect()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    existing = {}
    for t in spark.catalog.listTables(database):
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{t.name}").collect()}
        if "martflow.rule_changed_at" in props:
            existing[t.name] = props["martflow.rule_changed_at"]
    statements = []
    for name in sorted(existing):
        if name not in wanted or existing[name] != str(wanted[name].created_at):
            statements.append(f"DROP TABLE IF EXISTS {database}.{name}")
    for name, rule in sorted(wanted.items()):
        if name in existing and existing[name] == str(rule.created_at):
            continue
        cols = ", ".join(f"`{c}` STRING" for c in rule.columns if c)
        statements.append(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}/{uuid.uuid4().hex}' "
            f"TBLPROPERTIES ('martflow.primary_key' = '{rule.primary_key}', "
            f"'martflow.rule_changed_at' = '{rule.created_at}')")
    for stmt in statements:
        spark.sql(stmt)
    return statements


def write_day_figures(figures: DataFrame, path: str) -> DataFrame:
    """Store dashboard figures by ``day``, each written day replacing what stood there, and return them read back."""
    (figures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return figures.sparkSession.read.schema(figures.schema).parquet(path).select(*figures.columns)
