"""Rule-driven routing as a streaming job.

Each micro-batch re-reads the rule table (a static read sees only the files
present when it was planned, so it is planned again per batch), matches the
batch's changes to the rules in force at their arrival, writes routed fact
rows under their sink table, and upserts routed dimension rows into a new
dimension snapshot named by the batch id, built from the previous snapshot.
A replayed batch rebuilds the same snapshot from the same predecessor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from martflow.functions.relational import arrival_order, latest
from martflow.operators import routing
from martflow.plans.jobs import write_routed
from martflow.sources import changes as ch
from martflow.sources import rules as rl
from martflow.sources.topics import stream_topic_files
from martflow.streaming.microbatch import batch_path, start

SNAPSHOT_SCHEMA = "sink_table string, id string, ts bigint, arrived_at timestamp, " \
                  "topic_partition int, topic_offset bigint, fields map<string,string>"


def _previous_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    try:
        done = spark.read.parquet(root).select("batch").distinct().filter(F.col("batch") < batch_id)
        last = done.agg(F.max("batch")).collect()[0][0]
    except AnalysisException:
        last = None
    if last is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.parquet(batch_path(root, last)).select(*[f.split()[0] for f in SNAPSHOT_SCHEMA.split(", ")])


def route_batch(batch: DataFrame, batch_id: int, rules_reader: Callable[[], DataFrame],
                facts_dir: str, dims_dir: str) -> None:
    spark = batch.sparkSession
    rules = rl.read_rule_changes(rules_reader())
    spans = rl.rule_intervals(rules)
    live = ch.live_changes(ch.read_change_feed(batch))
    write_routed(routing.route_facts(live, spans), facts_dir, batch_id)

    routed = routing.route_dimensions(live, spans)
    tables = routing.dimension_tables(rules).select("sink_table", "created_at")
    fresh = (routed.join(F.broadcast(tables), "sink_table").filter(F.col("arrived_at") >= F.col("created_at"))
             .withColumn("id", F.col("fields")["id"]).filter(F.col("id").isNotNull())
             .select("sink_table", "id", "ts", *arrival_order(),
                     F.map_filter("fields", lambda k, v: k != "op_type").alias("fields")))
    # Rows of tables re-created since the previous snapshot are dropped with it.
    kept = (_previous_snapshot(spark, dims_dir, batch_id).join(F.broadcast(tables), "sink_table")
            .filter(F.col("arrived_at") >= F.col("created_at")).drop("created_at"))
    merged = latest(kept.unionByName(fresh), ["sink_table", "id"], ["ts", *arrival_order()])
    merged.write.mode("overwrite").parquet(batch_path(dims_dir, batch_id))


def run_routing(spark: SparkSession, topic_dir: str, rules_path: str, facts_dir: str, dims_dir: str,
                checkpoint: str, available_now: bool = False,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start routing over a change-feed topic folder with rules read from ``rules_path``."""
    stream = stream_topic_files(spark, topic_dir, max_files_per_trigger, starting="earliest")
    return start(stream, lambda df, bid: route_batch(df, bid, lambda: spark.read.parquet(rules_path),
                                                     facts_dir, dims_dir),
                 checkpoint, available_now=available_now, name="rule_routing")


def latest_dimensions(spark: SparkSession, dims_dir: str) -> DataFrame:
    """The dimension tables as of the newest snapshot."""
    last = spark.read.parquet(dims_dir).agg(F.max("batch")).collect()[0][0]
    return spark.read.parquet(batch_path(dims_dir, last)).select("sink_table", "id", "fields")
