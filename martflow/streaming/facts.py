"""Order-line facts as a streaming job: chained stream-stream joins.

Lines join their order insert (inner) and their activity and coupon inserts
(left) within the join bound, each side watermarked on its change time, and
the dictionary as a static broadcast side. A left-joined line is emitted once
its bound has passed, with nulls when nothing matched. Each micro-batch is
appended to a keyed log under its batch id; reading the log back keeps the
latest row per line id, which is the batch fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow import settings
from martflow.functions.relational import arrival_order, latest
from martflow.plans.facts import ORDER_DETAIL_COLUMNS, order_inserts, order_lines, text_date
from martflow.sources import changes as ch
from martflow.sources.topics import stream_topic_files
from martflow.streaming.microbatch import batch_path, start


def _within(a: str, b: str, seconds: int):
    return (F.col(a) >= F.col(b) - F.expr(f"INTERVAL {seconds} SECONDS")) & (
        F.col(a) <= F.col(b) + F.expr(f"INTERVAL {seconds} SECONDS"))


def order_detail_stream(live: DataFrame, dic: DataFrame, bound: int = settings.ORDER_JOIN_BOUND,
                        delay: str = "15 minutes") -> DataFrame:
    """Order-line fact rows from a stream of live changes (one row per line and match).

    The watermarked line time ``et`` is kept, so aggregations downstream can window on it.

    ``delay`` is how late a change may arrive and still join; it bounds the
    join state kept per side.
    """
    lines = (order_lines(live).withColumn("et", F.timestamp_seconds("ts")).withWatermark("et", delay))
    orders = (order_inserts(live).withColumn("o_et", F.timestamp_seconds("o_ts")).withWatermark("o_et", delay))
    acts = (ch.entity(live, "order_detail_activity")
            .select(ch.d("order_detail_id").alias("a_line"), ch.d("activity_id").alias("activity_id"),
                    ch.d("activity_rule_id").alias("activity_rule_id"),
                    F.timestamp_seconds("ts").alias("a_et"), F.col("ts").alias("a_ts"))
            .withWatermark("a_et", delay))
    coups = (ch.entity(live, "order_detail_coupon")
             .select(ch.d("order_detail_id").alias("c_line"), ch.d("coupon_id").alias("coupon_id"),
                     F.timestamp_seconds("ts").alias("c_et"), F.col("ts").alias("c_ts"))
             .withWatermark("c_et", delay))
    j = lines.join(orders, (F.col("order_id") == F.col("o_id")) & _within("et", "o_et", bound))
    j = j.join(acts, (F.col("id") == F.col("a_line")) & _within("a_et", "et", bound), "left")
    j = j.join(coups, (F.col("id") == F.col("c_line")) & _within("c_et", "et", bound), "left")
    names = dic.select(F.col("dic_code").alias("_code"), F.col("dic_name").alias("source_type_name"))
    j = j.join(names, F.col("source_type") == F.col("_code"))
    original = F.try_multiply(F.col("sku_num").cast("decimal(10,0)"), F.col("order_price")).try_cast("decimal(16,2)")
    return j.select(
        "id", "order_id", F.col("o_user_id").alias("user_id"), "sku_id", "sku_name",
        F.col("o_province_id").alias("province_id"), "activity_id", "activity_rule_id", "coupon_id",
        text_date(F.col("create_time")).alias("date_id"), "create_time", "source_id", "source_type",
        "source_type_name", "sku_num", original.alias("split_original_amount"), "split_activity_amount",
        "split_coupon_amount", "split_total_amount", "ts", "a_ts", "c_ts", "et", *arrival_order())


def compact(log: DataFrame) -> DataFrame:
    """The fact table from its keyed log: per line id the latest line, activity and coupon."""
    ranked = log.withColumn("_a", F.coalesce("a_ts", F.lit(-1))).withColumn("_c", F.coalesce("c_ts", F.lit(-1)))
    return latest(ranked, ["id"], ["ts", "_a", "_c"]).select(*ORDER_DETAIL_COLUMNS)


def run_order_detail(spark: SparkSession, topic_dir: str, dic: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = False, max_files_per_trigger: int | None = None,
                     delay: str = "15 minutes") -> StreamingQuery:
    """Start the order-line job over a change-feed topic folder."""
    live = ch.live_changes(ch.read_change_feed(stream_topic_files(spark, topic_dir, max_files_per_trigger, starting="earliest")))
    rows = order_detail_stream(live, dic, delay=delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))

    return start(rows, write, checkpoint, available_now=available_now, name="order_detail")


def run_cart_add(spark: SparkSession, topic_dir: str, dic: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cart-add facts as a stream: each change is judged alone, so each batch is a batch job.

    Facts of a batch are written as JSON text under the batch id; a replay
    rewrites the same folder, so no fact is written twice.
    """
    from martflow.plans.facts import CART_ADD_COLUMNS, cart_add
    from martflow.plans.jobs import write_batch_json

    def write(batch: DataFrame, batch_id: int) -> None:
        facts = cart_add(ch.read_change_feed(batch), dic).select(*CART_ADD_COLUMNS)
        write_batch_json(facts, out_dir, batch_id)

    return start(stream_topic_files(spark, topic_dir, max_files_per_trigger, starting="earliest"), write, checkpoint,
                 available_now=available_now, name="cart_add")
