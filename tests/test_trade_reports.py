"""Promotions, refund lead times, product pairs and the daily dimension load: hand-worked rows and laws."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martflow import queries
from martflow.plans import reports
from martflow.plans.dimension_load import dimension_rows, load_day, load_report
from martflow.sources.changes import live_changes, read_change_feed
from tests.build import at, change, secs, topic


def test_pairs_of_products(spark):
    orders = {"1": ["a", "b", "a", "c"], "2": ["a", "b"], "3": ["b", None], "4": ["d"]}
    rows = spark.createDataFrame([(o, s) for o, skus in orders.items() for s in skus], "order_id string, sku_id string")
    baskets = [sorted({s for s in skus if s}) for skus in orders.values()]
    one, two = Counter(s for b in baskets for s in b), Counter(p for b in baskets for p in combinations(b, 2))
    got = {(r.sku_a, r.sku_b): (r.orders_both, r.orders_a, r.orders_b, r.lift) for r in reports.bought_together(rows).collect()}
    assert got == {(a, b): (n, one[a], one[b], pytest.approx(4 * n / one[a] / one[b])) for (a, b), n in two.items()}


def test_promotions(spark):
    """Made-up changes: one coupon claimed twice, one never used, and an activity that the catalogue lacks."""
    claim = change("coupon_use", "insert", {"id": "7", "coupon_id": "1"}, secs(2))
    live = live_changes(read_change_feed(topic(spark, [
        change("coupon_info", "insert", {"id": "1", "coupon_name": "old"}, secs(1)),
        change("coupon_info", "update", {"id": "1", "coupon_name": "new"}, secs(2)),
        change("coupon_info", "bootstrap-insert", {"id": "2", "coupon_name": "unused"}, secs(1)),
        claim, claim, change("coupon_use", "insert", {"id": "8", "coupon_id": "1"}, secs(2))])))
    money = ", ".join(f"{c} decimal(16,2)" for c in ("split_total_amount", "split_coupon_amount", "split_activity_amount", "split_payment_amount"))
    lines = spark.createDataFrame([("1", "1", "9", 10, 2, None, 10), ("1", "1", None, 5, 1, None, 5)],
                                  "order_id string, coupon_id string, activity_id string, a int, b int, c int, d int")
    lines = lines.select("order_id", "coupon_id", "activity_id", *[F.col(k).cast("decimal(16,2)").alias(n.split()[0])
                                                                   for k, n in zip("abcd", money.split(", "))])
    got = {tuple(r) for r in reports.promotion_results(live, lines, lines).collect()}
    assert got == {("coupon", "1", "new", 2, 1, 15, 3, 15), ("coupon", "2", "unused", 0, 0, 0, 0, 0), ("activity", "9", None, 0, 1, 10, 0, 10)}


def test_refund_times(spark):
    paid = spark.createDataFrame([("1", "o", "s", "t", 100), ("1", "o", "s", "t", 90), ("2", "p", "s", "t", 50), ("3", "o", "s", None, 70)],
                                 "id string, order_id string, sku_id string, callback_time string, ts long")
    orders = spark.createDataFrame([("o", 60)], "order_id string, refund_requested_ts long")
    products = spark.createDataFrame([("s", "5", "brand")], "sku_id string, tm_id string, tm_name string")
    assert [tuple(r) for r in reports.refund_lead_times(paid, orders, products).collect()] == [
        (dt.date(1970, 1, 1), "5", "brand", 2, 30, 30, 30)]


def test_a_day_writes_only_what_changed(spark, scratch_dir):
    def day(*rows):
        return spark.createDataFrame([("t", {"op_type": "update", **fields}, ts, at(k), 0, k) for k, (fields, ts) in enumerate(rows)],
                                     "sink_table string, fields map<string,string>, ts long, arrived_at timestamp, topic_partition int, topic_offset long")

    one, two, three = (dt.date(2026, 11, n) for n in (1, 2, 3))
    load_day(day(({"id": "1", "v": "a"}, 1), ({"id": "2", "v": "a"}, 1), ({"v": "no id"}, 1)), one, scratch_dir, first=True)
    second = day(({"id": "1", "v": "a", "w": None}, 9), ({"id": "2", "v": "b"}, 2), ({"id": "3", "v": "c"}, 2))
    # The older change of id 1 comes too late to replace what the second day confirmed.
    third = day(({"id": "1", "v": "late"}, 5))
    for batch, date in ((second, two), (second, two), (third, three), (third, three)):
        load_day(batch, date, scratch_dir)
    assert {(r.id, r.fields["v"]) for r in dimension_rows(spark, scratch_dir).collect()} == {("1", "a"), ("2", "b"), ("3", "c")}
    assert {tuple(r) for r in load_report(spark, scratch_dir).collect()} == {
        (one, "t", 2, 2, 0, 0), (two, "t", 3, 1, 1, 1), (three, "t", 1, 0, 0, 1)}
    assert spark.read.parquet(f"{scratch_dir}/rows/day={two}").filter("fields is not null").count() == 2


def test_loaded_dimensions_equal_the_upserted_ones(spark, tables_dir, scratch_dir):
    report = queries.dimension_load(spark, tables_dir, scratch_dir)
    entries = lambda df: {(r.sink_table, r.id, tuple(sorted(r.fields.items()))) for r in df.collect()}
    wanted = entries(queries.upsert_dimension(spark, tables_dir))
    got = entries(dimension_rows(spark, scratch_dir))
    assert {k[:2] for k in got} == {k[:2] for k in wanted}
    plain = lambda rows: {(t, i, tuple((k, v) for k, v in f if v is not None)) for t, i, f in rows}
    assert plain(got) == plain(wanted)
    inserted = {r.sink_table: r.n for r in report.groupBy("sink_table").agg(F.sum("inserted").alias("n")).collect()}
    assert inserted == Counter(t for t, _, _ in wanted)
