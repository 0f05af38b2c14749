"""Cancellations, payments, refund requests and refund payments as a streaming job.

The parts of such a fact arrive in any order and however late. Each
micro-batch therefore stores its changes, finds the orders that they belong to,
and derives these orders' facts again from all their changes so far, with the
functions of the batch jobs. An order's facts from the last batch that touched
it replace its earlier ones, so the result is that of the batch jobs however
the feed is cut, and a replayed batch only writes its own folders again.

An index from orders to batches says which batches hold the changes of the
orders at hand; other batches are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.json_text import record_json
from martflow.plans import facts
from martflow.sources.change_store import STORED, sorted_out
from martflow.sources.changes import STORED_TABLE, d, live_changes
from martflow.sources.topics import stream_topic_files
from martflow.streaming.microbatch import batch_path, start

TRADE_TABLES = ("order_info", "order_detail", "order_detail_activity", "order_detail_coupon", "payment_info", "order_refund_info", "refund_payment")

_CHANGES = (f"topic_partition int, topic_offset bigint, arrived_at timestamp, database string, table_name string, type string, ts bigint, "
            f"data map<string,string>, old map<string,string>, order string, batch int, {STORED_TABLE} string")
_ORDERS = "order string, batch int"
_FACTS = ("id string, order_id string, sku_id string, ts bigint, amount decimal(16,2), value string, batch int, fact string")


def order_facts(live: DataFrame, dic: DataFrame) -> DataFrame:
    """``fact, id, order_id, sku_id, ts, amount`` and ``value``, the whole fact as text, from live changes of the trade tables."""
    details = facts.order_detail(live, dic)
    found = {
        "cancel_detail": (facts.cancel_detail(details, live), "id", "split_total_amount"),
        "pay_detail": (facts.pay_detail(details, live, dic).select(*facts.PAY_DETAIL_COLUMNS), "order_detail_id", "split_payment_amount"),
        "order_refund": (facts.order_refund(live, dic).select(*facts.ORDER_REFUND_COLUMNS), "id", "refund_amount"),
        "refund_payment": (facts.refund_payment(live, dic), "id", "refund_amount")}
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("fact"), F.col(key).alias("id"), "order_id", "sku_id", "ts", F.col(amount).alias("amount"),
                    record_json(*rows.columns).alias("value")) for name, (rows, key, amount) in found.items()])


def _order() -> Column:
    """The order that a change belongs to."""
    return F.when(F.col("table_name") == "order_info", d("id")).otherwise(d("order_id"))


def update_facts(batch: DataFrame, batch_id: int, dic: DataFrame, out_dir: str, state_dir: str) -> None:
    """Store one micro-batch of the change feed and write the facts of all orders in it."""
    spark = batch.sparkSession
    usable = (sorted_out(batch).filter((F.col("outcome") == STORED) & F.col("table_name").isin(*TRADE_TABLES))
              .drop("outcome", "value").withColumn("order", _order()).filter(F.col("order").isNotNull()))
    usable.write.mode("overwrite").partitionBy(STORED_TABLE).parquet(batch_path(f"{state_dir}/changes", batch_id))
    changes = spark.read.schema(_CHANGES).parquet(f"{state_dir}/changes")
    (changes.filter(F.col("batch") == batch_id).select("order").distinct()
     .write.mode("overwrite").parquet(batch_path(f"{state_dir}/orders", batch_id)))
    index = spark.read.schema(_ORDERS).parquet(f"{state_dir}/orders").filter(F.col("batch") <= batch_id)
    touched = index.filter(F.col("batch") == batch_id).select("order")
    batches = [row[0] for row in index.join(touched, "order", "left_semi").select("batch").distinct().collect()]
    history = changes.filter(F.col("batch").isin(batches)).join(touched, "order", "left_semi")
    (order_facts(live_changes(history.drop("order", "batch")), dic)
     .write.mode("overwrite").partitionBy("fact").parquet(batch_path(f"{out_dir}/facts", batch_id)))
    touched.write.mode("overwrite").parquet(batch_path(f"{out_dir}/orders", batch_id))


def read_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The facts as they stand: of each order those of the last batch that touched it."""
    last = spark.read.schema(_ORDERS).parquet(f"{out_dir}/orders").groupBy(F.col("order").alias("order_id")).agg(F.max("batch").alias("batch"))
    return spark.read.schema(_FACTS).parquet(f"{out_dir}/facts").join(last, ["order_id", "batch"]).drop("batch")


def run_trade_facts(spark: SparkSession, topic_dir: str, dic: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                    available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job over a change-feed topic folder; resumes from ``checkpoint`` after a restart."""
    stream = stream_topic_files(spark, topic_dir, max_files_per_trigger, starting="earliest")
    return start(stream, lambda df, bid: update_facts(df, bid, dic, out_dir, state_dir), checkpoint,
                 available_now=available_now, name="trade_facts")
