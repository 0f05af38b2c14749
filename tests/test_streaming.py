"""Streaming jobs over a topic folder: same rows as the batch job, nothing repeated on restart."""

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martflow import queries
from martflow.operators import clickstream as cs
from martflow.streaming.clickstream import compare_splits, read_split, run_split, write_split
from martflow.streaming.summaries import run_page_views
from tests.build import log, ms, topic


def topic_folder(spark, tables_dir, scratch, parts=3):
    """The stored topic cut into ``parts`` files in arrival order, one per trigger."""
    t = spark.read.parquet(f"{tables_dir}/app_log.parquet")
    ordered = t.withColumn("_slice", F.ntile(parts).over(
        Window.orderBy("arrived_at", "topic_partition", "topic_offset")))
    folder = os.path.join(scratch, "topic")
    for i in range(1, parts + 1):
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
    return folder, t


def test_split_stream_equals_batch_and_survives_restart(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, t = topic_folder(spark, tables, scratch_dir)
    out, state, ckpt = (os.path.join(scratch_dir, n) for n in ("out", "state", "ckpt"))
    q = run_split(spark, folder, out, state, ckpt, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    expected = {r.output: r.rows for r in cs.split_counts(t).collect()}

    def counts():
        return {r.output: r["count"] for r in read_split(spark, out).groupBy("output").count().collect()}

    assert counts() == {name: rows for name, rows in expected.items() if rows}
    assert len([d for d in os.listdir(os.path.join(out, "records")) if d.startswith("batch=")]) == 3
    # A restart with the same checkpoint finds nothing new and writes nothing twice.
    q = run_split(spark, folder, out, state, ckpt, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    assert counts() == {name: rows for name, rows in expected.items() if rows}
    rejected = read_split(spark, out).filter("output = 'rejected'")
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "null", "not_json", "not_object", "missing_field"}


def test_late_first_records_correct_what_was_written(spark, scratch_dir):
    """Made-up devices whose first records arrive last: one new day moves, one device was never new."""
    rows = [log("a", ms(3), "1", page={"page_id": "home"}), log("b", ms(3), "1", page={"page_id": "home"}, displays=[{"item": "1"}]),
            log("c", ms(3), "1", start={"entry": "icon"}), log("a", ms(2), "1", page={"page_id": "home"}), log("b", ms(1), "0", start={"entry": "icon"}),
            log("a", ms(2, 5), "1", page={"page_id": "cart"}), log("c", ms(4), "1", page={"page_id": "home"})]
    table = topic(spark, rows)
    folder, out, state, ckpt = (os.path.join(scratch_dir, n) for n in ("late", "out", "state", "ckpt"))
    for k in range(len(rows)):
        table.filter(F.col("topic_offset") == k).coalesce(1).write.mode("append").parquet(folder)
        # Stopped and started again after each record.
        run_split(spark, folder, out, state, ckpt, available_now=True).awaitTermination()
    written = read_split(spark, out)
    is_new = lambda output: {r.topic_offset: json.loads(r.value) for r in written.filter(F.col("output") == output).collect()}
    assert {k: v["common"]["is_new"] for k, v in is_new("page").items()} == {0: "0", 1: "0", 3: "1", 5: "1", 6: "0"}
    assert is_new("display")[1]["fields"]["is_new"] == "0" and is_new("start")[2]["common"]["is_new"] == "1"
    write_split(table, os.path.join(scratch_dir, "batch"))
    for r in compare_splits(written, read_split(spark, os.path.join(scratch_dir, "batch"))).collect():
        assert (r.only_stream, r.only_batch) == (0, 0) and r.stream_rows == r.batch_rows


@pytest.mark.parametrize("files", [1, 5])
def test_replay_equals_batch_however_it_is_cut(spark, files):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = {r.output: r for r in queries.stream_replay_equals_batch(spark, tables, files).collect()}
    assert {n: r.batch_rows for n, r in found.items()} == {r.output: r.rows for r in queries.app_log_split(spark, tables).collect()}
    assert all((r.only_stream, r.only_batch) == (0, 0) for r in found.values()) and len(found) == 6


def test_comparison_finds_differences(spark):
    rows = lambda values: spark.createDataFrame([("page", 0, k, None, None, v) for k, v in values],
                                                "output string, topic_partition int, topic_offset bigint, element int, reason string, value string")
    (page,) = [r for r in compare_splits(rows([(1, "a"), (1, "a"), (2, "b")]), rows([(1, "a"), (2, "c")])).collect() if r.output == "page"]
    assert tuple(page)[1:] == (3, 2, 2, 1)


def test_page_view_stream_emits_each_window_once(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, t = topic_folder(spark, tables, scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "pv"), os.path.join(scratch_dir, "pv_ckpt")
    run_page_views(spark, folder, out, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    run_page_views(spark, folder, out, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    rows = spark.read.parquet(out)
    pages = cs.page_records(cs.valid_records(t)).count()
    total = rows.agg(F.sum("pv_ct")).collect()[0][0]
    assert 0 < total <= pages
    assert rows.groupBy("stt", "page_id").count().filter("count > 1").count() == 0


def change_folder(spark, tables_dir, scratch, parts=3):
    t = spark.read.parquet(f"{tables_dir}/db_changes.parquet")
    ordered = t.withColumn("_slice", F.ntile(parts).over(
        Window.orderBy("arrived_at", "topic_partition", "topic_offset")))
    folder = os.path.join(scratch, "changes")
    for i in range(1, parts + 1):
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_order_detail_stream_equals_batch(spark, scratch_dir):
    from martflow import queries
    from martflow.streaming.facts import compact, run_order_detail

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = change_folder(spark, tables, scratch_dir)
    # Made-up closing changes, far in the future, one per joined input: they move
    # every watermark past the end so lines without activity or coupon are emitted.
    import datetime as dt
    import json

    far = 4_000_000_000
    closing = [("order_info", {"id": "closing", "user_id": "0"}),
               ("order_detail", {"id": "closing", "order_id": "closing", "source_type": "2401"}),
               ("order_detail_activity", {"id": "closing", "order_detail_id": "closing"}),
               ("order_detail_coupon", {"id": "closing", "order_detail_id": "closing"})]
    rows = [(9, i, dt.datetime(2096, 1, 1, tzinfo=dt.timezone.utc),
             json.dumps({"database": "shop_oltp", "table": t, "type": "insert", "ts": far, "data": d}))
            for i, (t, d) in enumerate(closing)]
    (spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, arrived_at timestamp, value string")
     .coalesce(1).write.mode("append").parquet(folder))
    dic = spark.read.parquet(f"{tables}/base_dic.parquet")
    out, ckpt = os.path.join(scratch_dir, "od"), os.path.join(scratch_dir, "od_ckpt")
    run_order_detail(spark, folder, dic, out, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    streamed = compact(spark.read.parquet(out)).filter("id <> 'closing'")
    batch = queries.order_detail(spark, tables)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_routing_stream_equals_batch(spark, scratch_dir):
    from martflow import queries
    from martflow.streaming.routing import latest_dimensions, run_routing

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = change_folder(spark, tables, scratch_dir)
    facts, dims, ckpt = (os.path.join(scratch_dir, n) for n in ("facts", "dims", "rt_ckpt"))
    run_routing(spark, folder, f"{tables}/rule_changes.parquet", facts, dims, ckpt,
                available_now=True, max_files_per_trigger=1).awaitTermination()
    written = spark.read.text(facts).groupBy("sink_table").count()
    expected = queries.db_fact_router(spark, tables)
    assert {r.sink_table: r["count"] for r in written.collect()} == {r.sink_table: r.rows for r in expected.collect()}
    got = latest_dimensions(spark, dims)
    want = queries.dim_sync(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_traffic_stream_counts_each_device_once_a_day(spark, scratch_dir):
    import datetime as dt
    import json

    from martflow.sources.topics import stream_topic_files
    from martflow.streaming.microbatch import start
    from martflow.streaming.summaries import traffic_windows

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, t = topic_folder(spark, tables, scratch_dir)
    # A made-up page view far in the future closes every earlier window.
    closing = json.dumps({"common": {"mid": "closing", "is_new": "0"}, "page": {"page_id": "home"},
                          "ts": 4_000_000_000_000})
    (spark.createDataFrame([(9, 0, dt.datetime(2096, 1, 1, tzinfo=dt.timezone.utc), closing)],
                           "topic_partition int, topic_offset bigint, arrived_at timestamp, value string")
     .coalesce(1).write.mode("append").parquet(folder))
    raw = stream_topic_files(spark, folder, 1, starting="earliest")
    # The split job corrects is_new upstream; here the raw flag stands in for it.
    pages = cs.page_records(cs.valid_records(raw).withColumn("is_new", F.col("is_new_raw")))
    out = os.path.join(scratch_dir, "traffic")
    start(traffic_windows(pages), lambda df, bid: df.write.mode("overwrite").parquet(f"{out}/batch={bid}"),
          os.path.join(scratch_dir, "traffic_ckpt"), available_now=True).awaitTermination()
    rows = spark.read.parquet(out)
    page_recs = cs.page_records(cs.valid_records(t))
    devices_days = (page_recs.filter("mid is not null")
                    .select("mid", F.to_date(F.timestamp_millis("ts")).alias("d")).distinct().count())
    pv, uv = rows.agg(F.sum("pv_ct"), F.sum("uv_ct")).collect()[0]
    assert 0 < pv <= page_recs.count()
    assert 0 < uv <= devices_days
    assert rows.groupBy("stt", "vc", "ch", "ar", "is_new").count().filter("count > 1").count() == 0


def test_raw_topic_stream_equals_batch(spark, scratch_dir):
    from martflow.sources.topics import read_raw_topic, stream_topic_files
    from martflow.streaming.microbatch import start

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, t = topic_folder(spark, tables, scratch_dir)
    out = os.path.join(scratch_dir, "raw")
    start(read_raw_topic(stream_topic_files(spark, folder, 1, starting="earliest")),
          lambda df, bid: df.write.mode("overwrite").parquet(f"{out}/batch={bid}"),
          os.path.join(scratch_dir, "raw_ckpt"), available_now=True).awaitTermination()
    streamed = spark.read.parquet(out).drop("batch")
    batch = read_raw_topic(t)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_cart_add_stream_equals_batch(spark, scratch_dir):
    from martflow import queries
    from martflow.streaming.facts import run_cart_add

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = change_folder(spark, tables, scratch_dir)
    dic = spark.read.parquet(f"{tables}/base_dic.parquet")
    out, ckpt = os.path.join(scratch_dir, "carts"), os.path.join(scratch_dir, "carts_ckpt")
    for _ in range(2):
        run_cart_add(spark, folder, dic, out, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    batch = queries.cart_add(spark, tables)
    streamed = spark.read.schema(batch.schema).json(out).select(*batch.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_latest_start_skips_earlier_records(spark, scratch_dir):
    from martflow.sources.topics import stream_topic_files
    from martflow.streaming.microbatch import start

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, t = topic_folder(spark, tables, scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "late_out"), os.path.join(scratch_dir, "late_ckpt")
    marker = ckpt + "_started"

    def run():
        stream = stream_topic_files(spark, folder, 1, starting="latest", start_marker=marker)
        start(stream, lambda df, bid: df.write.mode("overwrite").parquet(f"{out}/batch={bid}"), ckpt,
              available_now=True).awaitTermination()

    run()
    assert spark.read.parquet(out).count() == 0
    import datetime as dt

    # A made-up record arriving after the first start is read on the next run.
    fresh = [(5, 1, dt.datetime(2096, 1, 1, tzinfo=dt.timezone.utc), '{"common":{},"ts":1}')]
    (spark.createDataFrame(fresh, "topic_partition int, topic_offset bigint, arrived_at timestamp, value string")
     .coalesce(1).write.mode("append").parquet(folder))
    run()
    assert [r.topic_partition for r in spark.read.parquet(out).collect()] == [5]


def test_sku_order_stream_sums_every_line_once(spark, scratch_dir):
    import datetime as dt
    import json

    from martflow import queries
    from martflow.streaming.summaries import run_sku_orders

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = change_folder(spark, tables, scratch_dir)
    # Made-up closing changes far in the future flush every join and window.
    far = 4_000_000_000
    closing = [("order_info", {"id": "closing", "user_id": "0"}),
               ("order_detail", {"id": "closing", "order_id": "closing", "source_type": "2401", "sku_id": "closing"}),
               ("order_detail_activity", {"id": "closing", "order_detail_id": "closing"}),
               ("order_detail_coupon", {"id": "closing", "order_detail_id": "closing"})]
    rows = [(9, i, dt.datetime(2096, 1, 1, tzinfo=dt.timezone.utc),
             json.dumps({"database": "shop_oltp", "table": t, "type": "insert", "ts": far + i, "data": d}))
            for i, (t, d) in enumerate(closing)]
    (spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, arrived_at timestamp, value string")
     .coalesce(1).write.mode("append").parquet(folder))
    dic = spark.read.parquet(f"{tables}/base_dic.parquet")
    out, ckpt = os.path.join(scratch_dir, "sku"), os.path.join(scratch_dir, "sku_ckpt")
    run_sku_orders(spark, folder, dic, out, ckpt, lambda: queries.Tables(spark, tables).catalogue, available_now=True,
                   max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out).filter("sku_id <> 'closing'")
    lines = queries.order_detail(spark, tables)
    want = lines.agg(F.sum("split_total_amount")).collect()[0][0]
    assert got.agg(F.sum("order_amount")).collect()[0][0] == want
    assert got.groupBy("stt", "sku_id").count().filter("count > 1").count() == 0
    named = got.filter("sku_name is not null").count()
    assert named > 0


def _closed_page_folder(spark, scratch_dir):
    import datetime as dt
    import json

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, t = topic_folder(spark, tables, scratch_dir)
    # A made-up page view far in the future closes every earlier window.
    closing = json.dumps({"common": {"mid": "closing", "is_new": "0"}, "page": {"page_id": "cart"},
                          "ts": 4_000_000_000_000})
    (spark.createDataFrame([(9, 0, dt.datetime(2096, 1, 1, tzinfo=dt.timezone.utc), closing)],
                           "topic_partition int, topic_offset bigint, arrived_at timestamp, value string")
     .coalesce(1).write.mode("append").parquet(folder))
    return folder, t


def test_visitor_and_login_streams(spark, scratch_dir):
    from martflow import queries
    from martflow.sources.topics import stream_topic_files
    from martflow.streaming.microbatch import start
    from martflow.streaming.summaries import login_windows, page_visitor_windows

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, t = _closed_page_folder(spark, scratch_dir)
    for name, build in (("visitors", page_visitor_windows), ("logins", login_windows)):
        pages = cs.page_records(cs.valid_records(stream_topic_files(spark, folder, 1, starting="earliest")))
        out = os.path.join(scratch_dir, name)
        start(build(pages), lambda df, bid, o=out: df.write.mode("overwrite").parquet(f"{o}/batch={bid}"),
              os.path.join(scratch_dir, name + "_ckpt"), available_now=True).awaitTermination()
    visitors = spark.read.parquet(os.path.join(scratch_dir, "visitors"))
    firsts = queries.page_visitors_window(spark, tables)
    got = visitors.agg(F.sum("home_uv_ct"), F.sum("good_detail_uv_ct")).collect()[0]
    cap = (queries.filter_pages(spark, tables).filter("mid is not null")
           .select("mid", "page_id", F.to_date(F.timestamp_millis("ts"))).distinct().count())
    assert 0 < got[0] + got[1] <= cap and firsts.count() > 0
    logins = spark.read.parquet(os.path.join(scratch_dir, "logins"))
    uu = logins.agg(F.sum("uu_ct")).collect()[0][0]
    user_days = queries.returning_user(spark, tables).filter("first_of_day = 1").count()
    assert 0 < uu <= user_days
    assert logins.groupBy("stt").count().filter("count > 1").count() == 0


def test_register_and_cart_user_streams(spark, scratch_dir):
    import datetime as dt
    import json

    from martflow import queries
    from martflow.sources import changes as ch
    from martflow.sources.topics import stream_topic_files
    from martflow.streaming.microbatch import start
    from martflow.streaming.summaries import cart_user_windows, register_windows

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = change_folder(spark, tables, scratch_dir)
    # Made-up closing changes far in the future close every earlier window.
    closing = [("user_info", {"id": "closing", "create_time": "2096-01-01 00:00:00"}),
               ("cart_info", {"id": "closing", "user_id": "closing", "sku_num": 1})]
    rows = [(9, i, dt.datetime(2096, 1, 1, tzinfo=dt.timezone.utc),
             json.dumps({"database": "shop_oltp", "table": t, "type": "insert", "ts": 3_976_300_800, "data": d}))
            for i, (t, d) in enumerate(closing)]
    (spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, arrived_at timestamp, value string")
     .coalesce(1).write.mode("append").parquet(folder))
    dic = spark.read.parquet(f"{tables}/base_dic.parquet")
    builds = {"signups": lambda feed: register_windows(ch.live_changes(feed)),
              "carts": lambda feed: cart_user_windows(feed, dic)}
    for name, build in builds.items():
        feed = ch.read_change_feed(stream_topic_files(spark, folder, 1, starting="earliest"))
        out = os.path.join(scratch_dir, name)
        start(build(feed), lambda df, bid, o=out: df.write.mode("overwrite").parquet(f"{o}/batch={bid}"),
              os.path.join(scratch_dir, name + "_ckpt"), available_now=True).awaitTermination()
    signups = spark.read.parquet(os.path.join(scratch_dir, "signups"))
    live = ch.live_changes(ch.read_change_feed(spark.read.parquet(f"{tables}/db_changes.parquet")))
    all_signups = ch.entity(live, "user_info").count()
    assert 0 < signups.agg(F.sum("register_ct")).collect()[0][0] <= all_signups
    assert queries.register_window(spark, tables).count() > 0
    carts = spark.read.parquet(os.path.join(scratch_dir, "carts"))
    user_days = (queries.cart_add(spark, tables).filter("user_id is not null")
                 .select("user_id", F.to_date(F.timestamp_seconds("ts"))).distinct().count())
    assert 0 < carts.agg(F.sum("cart_add_uu_ct")).collect()[0][0] <= user_days
    assert carts.groupBy("stt").count().filter("count > 1").count() == 0
