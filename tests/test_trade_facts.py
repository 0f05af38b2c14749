"""Trade facts from the stream equal those of the batch jobs, however the feed is cut."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martflow import queries
from martflow.sources.changes import live_changes, read_change_feed
from martflow.streaming.trade_facts import order_facts, read_facts, run_trade_facts
from tests.build import change, topic


def expected(spark, folder):
    parts = {"cancel_detail": ("id", "split_total_amount"), "pay_detail": ("order_detail_id", "split_payment_amount"),
             "order_refund": ("id", "refund_amount"), "refund_payment": ("id", "refund_amount")}
    return Counter((name, *row) for name, (key, amount) in parts.items()
                   for row in getattr(queries, name)(spark, folder).select(key, "order_id", "sku_id", "ts", amount).collect())


@pytest.mark.parametrize("files", [1, 4])
def test_equals_the_batch_facts(spark, tables_dir, odd_dir, files):
    folder = odd_dir if files == 1 else tables_dir
    wanted = expected(spark, folder)
    assert Counter(tuple(r) for r in queries.live_trade_facts(spark, folder, files).collect()) == wanted and len(wanted) > 300


def test_parts_in_any_order_with_stops_between(spark, scratch_dir):
    """Made-up order whose payment and line come before the order itself, with a repeated delivery and a late coupon."""
    line = {"id": 5, "order_id": 1, "sku_id": 9, "sku_num": 1, "order_price": 4.5, "split_total_amount": 4.5, "source_type": "2401",
            "create_time": "2026-11-02 00:00:00"}
    order = {"id": 1, "user_id": 3, "province_id": 2, "order_status": "1001"}
    rows = [change("payment_info", "insert", {"id": 7, "order_id": 1, "payment_type": "1101", "callback_time": None}, 60),
            change("order_detail", "insert", line, 50), change("order_info", "insert", order, 50), change("order_detail", "insert", line, 50),
            change("order_info", "update", {**order, "order_status": "1003"}, 900, old={"order_status": "1001"}),
            change("order_detail_coupon", "insert", {"id": 1, "order_id": 1, "order_detail_id": 5, "coupon_id": 8}, 51),
            change("order_info", "insert", {**order, "id": 2}, 50)]
    dic = spark.createDataFrame([("2401", "search"), ("1101", "card")], "dic_code string, dic_name string")
    feed, at = topic(spark, rows), lambda name: os.path.join(scratch_dir, name)
    seen = []
    for k in range(len(rows)):
        feed.filter(F.col("topic_offset") == k).coalesce(1).write.mode("append").parquet(at("topic"))
        run_trade_facts(spark, at("topic"), dic, at("out"), at("state"), at("checkpoint"), available_now=True).awaitTermination()
        seen.append(sorted(r.fact for r in read_facts(spark, at("out")).collect()))
    assert seen == [[], [], ["pay_detail"], ["pay_detail"], *[["cancel_detail", "pay_detail"]] * 3]
    columns = ["fact", "order_id", "value"]
    wanted = order_facts(live_changes(read_change_feed(feed)), dic).select(*columns).collect()
    assert sorted(wanted) == sorted(read_facts(spark, at("out")).select(*columns).collect()) and '"coupon_id":"8"' in wanted[0].value
