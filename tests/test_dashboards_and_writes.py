"""Dashboard laws and idempotent writes over the sf0.01 tables."""

import json
import os

from pyspark.sql import functions as F

from martflow import queries
from martflow.plans import dashboards
from martflow.plans.jobs import write_summary_table

DAY = "20261111"


def test_gmv_totals_agree(spark, tables_dir):
    total = queries.gmv_total(spark, tables_dir, DAY).collect()[0].gmv
    by_spu = queries.gmv_by_spu(spark, tables_dir, DAY).agg(F.sum("amount")).collect()[0][0]
    by_tm = queries.gmv_by_trademark(spark, tables_dir, DAY).agg(F.sum("amount")).collect()[0][0]
    assert total > 0 and total == by_spu == by_tm


def test_empty_day(spark, tables_dir):
    assert queries.gmv_total(spark, tables_dir, "20200101").collect()[0].gmv == 0
    assert queries.keyword_counts(spark, tables_dir, "20200101").count() == 0
    payload = json.loads(queries.chart_payload(spark, tables_dir, "20200101").collect()[0].payload)
    assert payload == {"status": 0, "msg": "", "data": []}


def test_chart_payload_lists_brands(spark, tables_dir):
    payload = json.loads(queries.chart_payload(spark, tables_dir, DAY).collect()[0].payload)
    brands = {r.trademark_name: float(r.amount) for r in queries.gmv_by_trademark(spark, tables_dir, DAY).collect()}
    assert {d["name"]: d["value"] for d in payload["data"]} == brands


def test_hourly_traffic_fills_the_day(spark):
    rows = spark.createDataFrame([("2026-11-11 09:00:05", 3, 2, 5), ("2026-11-11 09:30:00", 1, 1, 1)],
                                 "stt string, uv_ct long, sv_ct long, pv_ct long")
    out = dashboards.hourly_traffic(spark, rows, DAY).orderBy("hour").collect()
    assert len(out) == 24 and out[9].uv == 4 and out[9].pv == 6
    assert sum(r.pv for r in out) == 6


def test_daily_visitors_equal_distinct_devices(spark, tables_dir):
    traffic = queries.traffic_window(spark, tables_dir)
    fod = queries.first_of_day(spark, tables_dir)
    firsts = fod.filter("first_of_day = 1").count()
    devices = fod.filter("mid is not null").select("mid", "day").distinct().count()
    assert firsts == devices
    hourly = queries.hourly_traffic(spark, tables_dir, DAY).agg(F.sum("pv")).collect()[0][0]
    day_pv = dashboards.on_day(traffic, DAY).agg(F.sum("pv_ct")).collect()[0][0]
    assert hourly == day_pv


def test_summary_write_is_idempotent(spark, tables_dir, scratch_dir):
    traffic = queries.traffic_window(spark, tables_dir).drop("ts").withColumn("ts", F.lit(0).cast("bigint"))
    target = os.path.join(scratch_dir, "traffic")
    first = write_summary_table(spark, traffic, "traffic", target).count()
    again = write_summary_table(spark, traffic, "traffic", target)
    assert again.count() == first == traffic.count()
    assert again.select("stt", "vc", "ch", "ar", "is_new").distinct().count() == first


def test_cart_records_round_trip(spark, tables_dir):
    adds = queries.cart_add(spark, tables_dir)
    records = queries.write_json_topic(spark, tables_dir)
    back = spark.read.json(records.rdd.map(lambda r: r.value), schema=adds.schema)
    assert back.exceptAll(adds).count() == 0 and adds.exceptAll(back).count() == 0
    one = json.loads(records.first().value)
    assert set(one) == set(adds.columns)


def test_keyed_log_reads_back_current_carts(spark, tables_dir):
    from martflow.sources.keyed_log import read_keyed_log

    log = queries.write_upsert_log(spark, tables_dir).withColumn("arrived_at", F.current_timestamp())
    # Arrival order within the table follows the topic position.
    t = spark.read.parquet(f"{tables_dir}/db_changes.parquet").select("topic_partition", "topic_offset", "arrived_at")
    log = log.drop("arrived_at").join(t, ["topic_partition", "topic_offset"])
    back = {json.loads(r.record_key)["id"] for r in read_keyed_log(log).collect()}
    current = {int(r.id) for r in queries.read_upsert_log(spark, tables_dir).filter("table_name = 'cart_info'").collect()}
    assert back == current


def test_routed_counts_match_facts(spark, tables_dir):
    counts = {r.sink_table: r.rows for r in queries.db_fact_router(spark, tables_dir).collect()}
    facts = {}
    for name in ("coupon_claim", "coupon_order", "coupon_pay", "comment_add", "favor_add", "user_register"):
        for r in getattr(queries, name)(spark, tables_dir).groupBy("sink_table").count().collect():
            facts[r.sink_table] = facts.get(r.sink_table, 0) + r["count"]
    assert counts == facts
    written = {r.sink_table: r["count"] for r in queries.write_routed(spark, tables_dir).groupBy("sink_table").count().collect()}
    assert written == counts
