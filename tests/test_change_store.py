"""The change store: one parse of the feed, kept by table."""

import os
from collections import Counter

from pyspark.sql import functions as F

from martflow import queries
from martflow.sources.change_store import add_changes, store_report, stored_feed
from martflow.sources.changes import clean_changes, live_changes, of_tables
from tests.build import change, topic


def records(spark):
    """Made-up records, one or more per outcome."""
    return topic(spark, [
        None, '{"database":"shop_oltp"', "[1]", '{"database":"shop_oltp","table":"a","data":{"id":1}},"x":2',
        change("a", "insert", {"id": 1}, 5, database="shop_audit"), {"table": "a", "data": {"id": 1}},
        {"database": "shop_oltp", "table": None, "data": {"id": 1}}, change("a", "bootstrap-start", {}, 5),
        {"database": "shop_oltp", "table": "a", "type": "insert", "data": [1]}, change("a", "delete", {"id": 1}, 6),
        change("a", "insert", {"id": 1}, 5), change("a", "insert", {"id": 1}, 5), change("17", "update", {"id": 2}, 7, old={"id": None})])


def test_outcomes(spark, scratch_dir):
    rows = store_report(add_changes(records(spark), os.path.join(scratch_dir, "store"))).collect()
    assert {(r.table_name, r.outcome): r.records for r in rows} == {
        (None, "empty"): 1, (None, "not_object"): 3, ("a", "other_database"): 2, (None, "no_table"): 1, ("a", "no_data"): 2,
        ("a", "stored"): 3, ("17", "stored"): 1}
    (empty,) = [r for r in rows if r.outcome == "empty"]
    assert empty.first_arrival == empty.last_arrival


def test_a_rerun_adds_only_new_records(spark, scratch_dir):
    path, every = os.path.join(scratch_dir, "store"), records(spark)
    add_changes(every.filter("topic_offset < 10"), path)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    earlier = files()
    store = add_changes(every, path)
    assert store.count() == every.count() and earlier < files()
    assert add_changes(every, path).groupBy("topic_partition", "topic_offset").count().filter("count > 1").isEmpty()
    quarantine = store.filter("outcome = 'not_object'").select("topic_offset", "value").collect()
    assert {r.topic_offset: r.value for r in quarantine}[2] == "[1]"


def test_stored_changes_answer_as_the_feed_does(spark, tables_dir, odd_dir, scratch_dir):
    for k, folder in enumerate((tables_dir, odd_dir)):
        feed = spark.read.parquet(f"{folder}/db_changes.parquet")
        stored = clean_changes(stored_feed(add_changes(feed, os.path.join(scratch_dir, str(k)))))
        text = lambda df: Counter(tuple(str(v) for v in r) for r in df.collect())
        assert text(stored) == text(queries.clean_changes(spark, folder))


def test_a_slice_reads_its_own_folder(spark, scratch_dir):
    store = add_changes(records(spark), os.path.join(scratch_dir, "store"))
    one = of_tables(live_changes(stored_feed(store)), "17")
    assert one.select(F.input_file_name()).distinct().count() == one.count() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "stored_table" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_a_job_reads_the_feed_once_and_sees_new_files(spark, scratch_dir):
    """No plan of a summary has the feed in it, and the session's store follows the topic."""
    folder = os.path.join(scratch_dir, "tables")
    feed = records(spark)
    feed.filter("topic_offset < 11").write.parquet(f"{folder}/db_changes.parquet")
    spark.conf.set(queries.CHANGE_STORE, os.path.join(scratch_dir, "kept"))
    try:
        before = {(r.table_name, r.outcome): r.records for r in queries.change_store(spark, folder).collect()}
        feed.filter("topic_offset >= 11").write.mode("append").parquet(f"{folder}/db_changes.parquet")
        after = {(r.table_name, r.outcome): r.records for r in queries.change_store(spark, folder).collect()}
    finally:
        spark.conf.unset(queries.CHANGE_STORE)
    assert before[("a", "stored")] == 2 and after[("a", "stored")] == 3 and after[("17", "stored")] == 1


def test_summaries_do_not_scan_the_feed_again(spark, tables_dir):
    for job in (queries.paying_users_window, queries.sku_order_window, queries.refund_window):
        assert "db_changes" not in job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
