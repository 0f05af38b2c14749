"""Jobs that write facts, summaries and dashboards."""

import datetime as dt
import json

from martflow import publish, queries


def test_facts_are_written_once_per_topic(spark, tables_dir, scratch_dir):
    topics = ("dwd_trade_cart_add", "dwd_trade_order_refund")
    for _ in range(2):
        publish.publish_facts(spark, tables_dir, scratch_dir, topics=topics)
    written = {r.topic: r["count"] for r in spark.read.parquet(scratch_dir).groupBy("topic").count().collect()}
    assert written == {t: queries.FACT_TOPICS[t](queries.Tables(spark, tables_dir)).count() for t in topics}


def test_order_records_carry_their_key(spark, tables_dir):
    records = queries.fact_topics(spark, tables_dir).filter("topic = 'dwd_trade_order_detail'").collect()
    assert records
    for r in records:
        assert json.loads(r.record_key) == {"id": json.loads(r.record_value)["id"]}


def test_dashboards_come_from_stored_summaries(spark, tables_dir, scratch_dir):
    names = ("traffic_window", "keyword_window", "sku_order_window", "province_order_window")
    publish.store_summaries(spark, tables_dir, scratch_dir, names)
    day = dt.date(2026, 11, 11)
    charts = {r.chart: json.loads(r.payload)["data"] for r in publish.stored_charts(spark, scratch_dir, day).collect()}
    assert set(charts) == {"gmv", "spu", "tm", "traffic", "province", "kw"}
    assert charts["gmv"] == float(queries.gmv_total(spark, tables_dir, "20261111").first().gmv)
    assert len(charts["traffic"]["categories"]) == 24
    views = {r.hour: r.pv for r in queries.hourly_traffic(spark, tables_dir, "20261111").collect()}
    assert charts["traffic"]["series"][0]["data"] == [views[h] for h in range(24)]
    assert {e["name"]: e["value"] for e in charts["kw"]} == {r.keyword: r.ct for r in queries.keyword_counts(spark, tables_dir, "20261111").collect()}


def test_dashboard_summaries_share_one_reading_of_the_change_feed(spark, tables_dir, monkeypatch):
    readings, add_changes = [], queries.add_changes
    monkeypatch.setattr(queries, "add_changes", lambda *args: readings.append(args) or add_changes(*args))
    queries.dashboard_charts(spark, tables_dir)
    assert len(readings) == 1
