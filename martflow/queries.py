"""Named queries over a folder of stored tables.

Each function takes a session and a folder holding ``app_log``,
``db_changes``, ``rule_changes``, ``base_dic`` and ``search_lexicon`` as
Parquet, runs one job or operator over the whole tables, and returns its
result with the documented columns. Jobs that also write their output have
writer functions in ``martflow.plans.jobs`` and streaming forms in
``martflow.streaming``.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow import settings
from martflow.functions.relational import arrival_order
from martflow.functions.json_text import record_json
from martflow.functions.timefmt import instant, text_time_ms
from martflow.operators import catalogue as cat
from martflow.operators import clickstream as cs
from martflow.operators import product_history as product_histories
from martflow.operators import routing
from martflow.operators.eventtime import arrival_watermark, mark_late
from martflow.operators.sequence import (delta_rows, first_of_day as flag_first_of_day, retract_rows,
                                         session_start as opens_visit, versions)
from martflow.plans import dashboards, facts, reports, summaries
from martflow.plans.dimension_load import load_days, load_report
from martflow.plans.jobs import fact_records, fresh_folder, write_day_figures, write_once, write_summary_table
from martflow.session import configure
from martflow.sources import changes as ch
from martflow.sources import dictionary, keyed_log, rules as rl, topics
from martflow.sources.change_store import add_changes, store_report, stored_feed
from martflow.streaming.clickstream import compare_splits, read_split, run_split, write_split
from martflow.streaming.trade_facts import read_facts, run_trade_facts

POSITION = ["topic_partition", "topic_offset"]
ARRIVAL = arrival_order()

# Session setting that names a lasting change store. Each job first adds what has arrived since;
# without it, a job that needs one makes its own.
CHANGE_STORE = "martflow.changeStore"


class Tables:
    """The stored inputs of one run and the shared derivations over them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return topics.read_table(self.spark, self.dir, name)

    @cached_property
    def app_log(self) -> DataFrame:
        return topics.spread(self.table("app_log"))

    @cached_property
    def db_changes(self) -> DataFrame:
        return topics.spread(self.table("db_changes"))

    @cached_property
    def rule_events(self) -> DataFrame:
        return rl.read_rule_changes(self.table("rule_changes"))

    @cached_property
    def dic(self) -> DataFrame:
        return dictionary.dictionary(self.table("base_dic"))

    @cached_property
    def feed(self) -> DataFrame:
        return ch.read_change_feed(self.db_changes)

    @cached_property
    def live(self) -> DataFrame:
        return ch.live_changes(self.feed)

    @cached_property
    def change_store(self) -> DataFrame:
        """The change store, brought up to date: the session's, or one of this run alone."""
        kept = self.spark.conf.get(CHANGE_STORE, None)
        return add_changes(self.table("db_changes"), kept or fresh_folder(self.spark, "changes"))

    @cached_property
    def stored(self) -> DataFrame:
        """The parsed feed for jobs that need several of its tables, or one more than once."""
        return stored_feed(self.change_store)

    @cached_property
    def stored_live(self) -> DataFrame:
        return ch.live_changes(self.stored)

    @cached_property
    def valid(self) -> DataFrame:
        return cs.valid_records(self.app_log)

    @cached_property
    def records(self) -> DataFrame:
        return cs.fix_new_visitor(self.valid).withColumn("common", cs.corrected_common())

    @cached_property
    def page_recs(self) -> DataFrame:
        """Page views as the app sent them, for all that does not ask whether a device is new."""
        return cs.page_records(self.valid)

    @cached_property
    def spans(self) -> DataFrame:
        return rl.rule_intervals(self.rule_events)

    @cached_property
    def catalogue(self) -> DataFrame:
        return cat.versions(self.stored_live)

    @cached_property
    def products(self) -> DataFrame:
        """The history table that summaries look up products in."""
        return write_once(product_histories.product_history(self.catalogue), "product_history")

    @cached_property
    def order_details(self) -> DataFrame:
        return facts.order_detail(self.stored_live, self.dic)

    @cached_property
    def pay_details(self) -> DataFrame:
        return facts.pay_detail(self.order_details, self.stored_live, self.dic)

    @cached_property
    def refunds(self) -> DataFrame:
        return facts.order_refund(self.stored_live, self.dic)

    # Facts that a summary reads several times, for its flags, its watermark and its sums: written once.

    @cached_property
    def order_facts(self) -> DataFrame:
        return write_once(self.order_details, "order_facts")

    @cached_property
    def pay_facts(self) -> DataFrame:
        return write_once(self.pay_details, "pay_facts")

    @cached_property
    def refund_facts(self) -> DataFrame:
        return write_once(self.refunds, "refund_facts")

    @cached_property
    def page_facts(self) -> DataFrame:
        return write_once(cs.page_records(self.records).select(*ARRIVAL, "mid", "ts", "is_new", "common", "page"), "page_facts")

    @cached_property
    def cart_adds(self) -> DataFrame:
        return facts.cart_add(self.feed, self.dic)

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("search_lexicon")


# ---------------------------------------------------------------- change feed

def read_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return t.feed.select(*POSITION, "database", "table_name", "type", "ts", "data", "old")


def change_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the change store up to date, and reports what it holds per table and outcome."""
    return store_report(Tables(spark, tables_dir).change_store)


def clean_changes(spark: SparkSession, tables_dir: str, database: str = settings.DATABASE) -> DataFrame:
    return ch.clean_changes(Tables(spark, tables_dir).feed, database)


def extract_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = facts.order_lines(Tables(spark, tables_dir).live)
    return lines.select(*POSITION, "id", "order_id", "sku_id", "sku_name", "create_time", "source_id",
                        "source_type", "sku_num", "order_price", "split_total_amount",
                        "split_activity_amount", "split_coupon_amount", "ts")


def status_transition(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = Tables(spark, tables_dir).live
    ups = ch.entity(live, "order_info", raw_types=None, types=("update",))
    kept = ups.filter(F.map_contains_key("old", "order_status") & ch.o("order_status").isNotNull()
                      & ch.d("order_status").isin(settings.STATUS_CANCELLED, settings.STATUS_REFUNDING,
                                                  settings.STATUS_REFUNDED))
    return kept.select(*POSITION, ch.d("id").alias("order_id"), ch.o("order_status").alias("old_status"),
                       ch.d("order_status").alias("new_status"), "ts")


def column_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = Tables(spark, tables_dir).live
    ups = ch.entity(live, "payment_info", raw_types=None, types=("update",))
    kept = ups.filter(F.map_contains_key("old", "callback_time"))
    return kept.select(*POSITION, ch.d("id").alias("id"), ch.d("order_id").alias("order_id"),
                       ch.d("callback_time").alias("callback_time"),
                       ch.o("callback_time").isNull().alias("old_was_null"), "ts")


def read_upsert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_log.current_rows(Tables(spark, tables_dir).feed)


def write_upsert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = keyed_log.keyed_records(Tables(spark, tables_dir).db_changes, "cart_info")
    return recs.select(*POSITION, "record_key", "record_value", "ts")


def write_json_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cart_add(spark, tables_dir)
    return rows.select(record_json(*rows.columns).alias("value"))


def read_jdbc_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).dic


def lookup_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = ch.entity(t.live, "order_refund_info").select(
        *POSITION, ch.d("id").alias("id"), ch.d("refund_reason_type").alias("refund_reason_type"))
    named = facts.lookup_name(rows, t.dic, "refund_reason_type", "reason_name", "inner")
    return named.select(*POSITION, "id", "refund_reason_type", "reason_name")


def lookup_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = ch.entity(t.live, "cart_info").select(
        *POSITION, ch.d("id").alias("id"), ch.d("source_type").alias("source_type"))
    named = facts.lookup_name(rows, t.dic, "source_type", "source_type_name", "left")
    return named.select(*POSITION, "id", "source_type", "source_type_name")


def stream_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = Tables(spark, tables_dir).stored_live
    lines = facts.order_lines(live)
    orders = facts.order_inserts(live)
    j = lines.join(orders, (F.col("order_id") == F.col("o_id"))
                   & (F.abs(F.col("ts") - F.col("o_ts")) <= settings.ORDER_JOIN_BOUND))
    return j.select(*POSITION, F.col("o_topic_partition").alias("order_partition"),
                    F.col("o_topic_offset").alias("order_offset"), F.col("id").alias("detail_id"),
                    "order_id", F.col("o_user_id").alias("user_id"),
                    F.col("o_province_id").alias("province_id"))


def stream_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = Tables(spark, tables_dir).stored_live
    lines = facts.order_lines(live)
    acts = ch.entity(live, "order_detail_activity").select(
        ch.d("order_detail_id").alias("a_line"), ch.d("activity_id").alias("activity_id"),
        ch.d("activity_rule_id").alias("activity_rule_id"), F.col("ts").alias("a_ts"))
    j = lines.join(acts, (F.col("id") == F.col("a_line"))
                   & (F.abs(F.col("ts") - F.col("a_ts")) <= settings.ORDER_JOIN_BOUND), "left")
    return j.select(*POSITION, F.col("id").alias("detail_id"), "activity_id", "activity_rule_id")


def enrich_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    orders = ch.entity(t.stored_live, "order_info").select(
        *POSITION, ch.d("id").alias("order_id"), ch.d("province_id").alias("province_id"), "ts")
    named = cat.lookup(orders, t.catalogue, "base_province", F.col("province_id"), F.col("ts"),
                       {"province_name": "name"}, "_pv")
    return named.select(*POSITION, "order_id", "province_id", "province_name")


def enrich_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    skus = (t.catalogue.filter((F.col("table_name") == "sku_info") & F.col("valid_to").isNull())
            .select(F.col("data")["id"].alias("sku_id")))
    full = cat.product_attributes(skus, t.catalogue, "sku_id", F.lit(cat.END_OF_INPUT))
    return full.select("sku_id", "sku_name", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id",
                       "category3_name", "category2_id", "category2_name", "category1_id", "category1_name")


# ---------------------------------------------------------------- clickstream

def app_log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.split_counts(Tables(spark, tables_dir).app_log)


def stream_replay_equals_batch(spark: SparkSession, tables_dir: str, files: int = 3) -> DataFrame:
    """Replays the clickstream as files of consecutive arrivals, one at a time, and compares the stream's split with the batch job's."""
    topic, folder = Tables(spark, tables_dir).table("app_log"), fresh_folder(spark, "replay")
    topic.repartitionByRange(files, *ARRIVAL).write.parquet(f"{folder}/topic")
    run_split(spark, f"{folder}/topic", f"{folder}/stream", f"{folder}/state", f"{folder}/checkpoint", available_now=True,
              max_files_per_trigger=1).awaitTermination()
    write_split(topic, f"{folder}/batch")
    return compare_splits(read_split(spark, f"{folder}/stream"), read_split(spark, f"{folder}/batch"))


def drop_malformed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.classify(Tables(spark, tables_dir).app_log).select(*POSITION, "status")


def fix_new_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = cs.fix_new_visitor(Tables(spark, tables_dir).valid)
    return recs.select(*POSITION, "mid", "ts", "is_new_raw", "is_new")


def log_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.starts(Tables(spark, tables_dir).records)


def log_displays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.displays(Tables(spark, tables_dir).records)


def log_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.actions(Tables(spark, tables_dir).records)


def log_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.errors(Tables(spark, tables_dir).records)


def log_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.pages(Tables(spark, tables_dir).records)


def read_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.read_raw_topic(Tables(spark, tables_dir).app_log)


def read_json_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.read_page_topic(Tables(spark, tables_dir).app_log)


# ---------------------------------------------------------------- rules and routing

def read_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).rule_events.drop("event_time")


def current_rules(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    return rl.current_rules(Tables(spark, tables_dir).rule_events, at).select(*rl.RULE_FIELDS)


def sync_dimension_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.dimension_tables(Tables(spark, tables_dir).rule_events)


def prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.prune_with_rule(t.live, t.spans, "sku_info")


def route_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.route_dimensions(t.live, t.spans).select(*POSITION, "sink_table", "fields", "ts")


def upsert_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.upsert_rows(routing.route_dimensions(t.live, t.spans))


def dim_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.dimension_contents(routing.route_dimensions(t.live, t.spans), t.rule_events)


def dimension_load(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merges each day's catalogue changes into the dimension store and reports what changed."""
    t = Tables(spark, tables_dir)
    store = store or fresh_folder(spark, "dimensions")
    load_days(routing.route_dimensions(t.live, t.spans), store)
    return load_report(spark, store)


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.route_facts(t.live, t.spans)


def route_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed(spark, tables_dir).select(*POSITION, "sink_table", "fields", "ts")


def db_fact_router(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_routed(spark, tables_dir).groupBy("sink_table")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def write_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed(spark, tables_dir).select("sink_table", F.to_json("fields").alias("value"))


def _routed_fact(spark: SparkSession, tables_dir: str, table: str, source_type: str,
                 transition: tuple[str, str] | None = None) -> DataFrame:
    r = _routed(spark, tables_dir).filter((F.col("table_name") == table)
                                          & (F.col("source_type") == source_type))
    if transition is not None:
        before, after = transition
        r = r.filter((F.col("old")["coupon_status"] == before) & (F.col("data")["coupon_status"] == after)
                     & (F.get_json_object("sink_extend", "$.old.coupon_status") == before)
                     & (F.get_json_object("sink_extend", "$.data.coupon_status") == after))
    return r.select(*POSITION, "sink_table", "fields", "ts")


def coupon_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed_fact(spark, tables_dir, "coupon_use", "insert")


def coupon_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed_fact(spark, tables_dir, "coupon_use", "update", ("1401", "1402"))


def coupon_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed_fact(spark, tables_dir, "coupon_use", "update", ("1402", "1403"))


def comment_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed_fact(spark, tables_dir, "comment_info", "insert")


def favor_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed_fact(spark, tables_dir, "favor_info", "insert")


def user_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed_fact(spark, tables_dir, "user_info", "insert")


# ---------------------------------------------------------------- versions

def _cart_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = Tables(spark, tables_dir).live
    rows = ch.entity(live, "cart_info", raw_types=None, types=("insert", "update")).select(
        ch.d("id").alias("cart_id"),
        (ch.amount(ch.d("cart_price")) * ch.d("sku_num").try_cast("decimal(20,2)"))
        .cast("decimal(38,2)").alias("amount"), "ts", *ARRIVAL)
    return versions(rows, "cart_id", ["ts", *ARRIVAL], "amount")


def retract_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = retract_rows(_cart_versions(spark, tables_dir), "cart_id", "amount")
    return out.select("cart_id", "version", "kind", F.col("amount").cast("decimal(38,2)"))


def delta_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = delta_rows(_cart_versions(spark, tables_dir), "cart_id", "amount")
    return out.select("cart_id", "version", F.col("delta").cast("decimal(38,2)"))


# ---------------------------------------------------------------- event time

def event_time_watermark(spark: SparkSession, tables_dir: str,
                         delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    pages = Tables(spark, tables_dir).page_recs.select(*POSITION, "arrived_at", "ts")
    wm = arrival_watermark(pages, "ts", delay_seconds)
    return wm.select(*POSITION, instant("ts").alias("event_time"),
                     instant("watermark_ms").alias("watermark"))


def drop_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = Tables(spark, tables_dir).page_recs.select(*POSITION, "arrived_at", "ts")
    marked = mark_late(pages, "ts")
    return marked.select(*POSITION, instant("window_start_ms").alias("window_start"), "late")


def tumble_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.page_view_counts(Tables(spark, tables_dir).page_recs)


def tumble_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = Tables(spark, tables_dir).valid.filter(F.col("start").isNotNull())
    return summaries.start_counts(recs)


def window_exact_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.order_counts_by_province(Tables(spark, tables_dir).order_details)


def stamp_window(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return summaries.window_stamps(Tables(spark, tables_dir).valid, zone)


# ---------------------------------------------------------------- detail facts

def cart_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).cart_adds.select(*facts.CART_ADD_COLUMNS)


def order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).order_details.select(*facts.ORDER_DETAIL_COLUMNS)


def cancel_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return facts.cancel_detail(t.order_details, t.stored_live)


def pay_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).pay_details.select(*facts.PAY_DETAIL_COLUMNS)


def order_refund(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).refunds.select(*facts.ORDER_REFUND_COLUMNS)


def refund_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return facts.refund_payment(t.stored_live, t.dic)


def live_trade_facts(spark: SparkSession, tables_dir: str, files: int = 3) -> DataFrame:
    """Follows the change feed as a stream of files and returns the cancellations, payments and refunds that stand at its end."""
    t, folder = Tables(spark, tables_dir), fresh_folder(spark, "trade_facts")
    t.table("db_changes").repartitionByRange(files, *ARRIVAL).write.parquet(f"{folder}/topic")
    run_trade_facts(spark, f"{folder}/topic", t.dic, f"{folder}/out", f"{folder}/state", f"{folder}/checkpoint", available_now=True,
                    max_files_per_trigger=1).awaitTermination()
    return read_facts(spark, f"{folder}/out").select("fact", "id", "order_id", "sku_id", "ts", "amount")


def order_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = facts.order_measures(Tables(spark, tables_dir).order_details)
    return m.select("id", "order_id", "sku_id", "province_id", "original_amount", "activity_amount",
                    "coupon_amount", "order_amount", "ts_ms")


# ---------------------------------------------------------------- trade summaries

def sku_order_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.sku_order_window(t.order_facts, t.products)


def province_order_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.province_order_window(t.order_facts, t.catalogue)


def refund_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.refund_window(t.refund_facts, t.products)


def first_ever(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = summaries.first_payments(Tables(spark, tables_dir).pay_facts)
    return rows.select("order_detail_id", "user_id", "ts", "first_ever")


def _signups(live: DataFrame) -> DataFrame:
    return (ch.entity(live, "user_info")
            .withColumn("event_ms", text_time_ms(ch.d("create_time")))
            .filter(F.col("event_ms").isNotNull())
            .select(*ARRIVAL, "event_ms"))


def register_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.register_window(_signups(Tables(spark, tables_dir).live))


def cart_users_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.cart_users_window(Tables(spark, tables_dir).cart_adds)


def paying_users_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.paying_users_window(Tables(spark, tables_dir).pay_facts)


# ---------------------------------------------------------------- dashboards

def gmv_total(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return dashboards.gmv_total(sku_order_window(spark, tables_dir), day)


def gmv_by_spu(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return dashboards.gmv_by_spu(sku_order_window(spark, tables_dir), day)


def gmv_by_trademark(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return dashboards.gmv_by_trademark(sku_order_window(spark, tables_dir), day)


def province_sales(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return dashboards.province_sales(province_order_window(spark, tables_dir), day)


def chart_payload(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return dashboards.chart_payload(gmv_by_trademark(spark, tables_dir, day))


def hourly_traffic(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return dashboards.hourly_traffic(spark, traffic_window(spark, tables_dir), day)


def keyword_counts(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return dashboards.keyword_counts(keyword_window(spark, tables_dir), day)


# ---------------------------------------------------------------- traffic

def filter_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.searches(Tables(spark, tables_dir).page_recs).select(*POSITION, "keyword", "ts")


def tokenize_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    toks = summaries.search_tokens(summaries.searches(t.page_recs), t.lexicon)
    return toks.select(*POSITION, "keyword", "ts")


def keyword_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summaries.keyword_window(t.page_recs, t.lexicon)


def session_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = Tables(spark, tables_dir).page_recs
    return pages.select(*POSITION, "mid", opens_visit(F.col("page")).alias("is_session_start"))


def first_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = Tables(spark, tables_dir).page_recs.select(*POSITION, "arrived_at", "mid", "ts")
    flagged = flag_first_of_day(pages, "mid", "ts", ["ts", *ARRIVAL], POSITION)
    return flagged.select(*POSITION, "mid", "day", "first_of_day")


def traffic_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.traffic_window(Tables(spark, tables_dir).page_facts)


def write_summary(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return write_summary_table(spark, traffic_window(spark, tables_dir), "traffic_window", target)


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = Tables(spark, tables_dir).page_recs
    pid = F.col("page")["page_id"]
    return pages.filter(pid.isin("home", "good_detail")).select(*POSITION, "mid", pid.alias("page_id"), "ts")


def page_visitors_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.page_visitors_window(Tables(spark, tables_dir).page_recs)


def filter_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = summaries.login_rows(Tables(spark, tables_dir).page_recs)
    return rows.select(*POSITION, "uid", "last_page_id", "ts")


def returning_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = summaries.login_flags(Tables(spark, tables_dir).page_recs)
    return rows.select(*POSITION, "uid", "day", "first_of_day", "is_back")


def login_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.login_window(Tables(spark, tables_dir).page_recs)


# ---------------------------------------------------------------- reports

def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dimension_history(Tables(spark, tables_dir).live)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).products


def dimension_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.dimension_rebuild(t.live, rl.current_rules(t.rule_events))


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_lifecycle(Tables(spark, tables_dir).live)


def visit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.visit_table(Tables(spark, tables_dir).app_log)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_retention(filter_logins(spark, tables_dir))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.product_funnel(t.valid, facts.cart_add(t.stored, t.dic), t.order_facts, t.pay_facts, t.refund_facts)


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.sales_reconciliation(t.stored_live, t.order_facts)


def promotion_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.promotion_results(t.stored_live, t.order_facts, t.pay_facts)


def refund_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    current = t.products.filter(F.col("valid_to").isNull())
    return reports.refund_lead_times(facts.refund_payment(t.stored_live, t.dic), reports.order_lifecycle(t.stored_live), current)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bought_together(Tables(spark, tables_dir).order_details)


def keyword_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.keyword_conversion(t.app_log, t.lexicon, t.table("search_results"))


def day_close(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Recomputes each day's dashboard figures from all rows and stores them in place of the live ones."""
    t = Tables(spark, tables_dir)
    figures = reports.day_close(t.order_facts, t.app_log, summaries.sku_order_window(t.order_facts, t.products),
                                summaries.province_order_window(t.order_facts, t.catalogue), summaries.traffic_window(t.page_facts))
    return write_day_figures(figures, target or fresh_folder(spark, "day_figures"))


FACT_TOPICS = {
    "dwd_trade_cart_add": lambda t: facts.cart_add(t.stored, t.dic).select(*facts.CART_ADD_COLUMNS),
    "dwd_trade_order_detail": lambda t: t.order_details.select(*facts.ORDER_DETAIL_COLUMNS),
    "dwd_trade_cancel_detail": lambda t: facts.cancel_detail(t.order_details, t.stored_live),
    "dwd_trade_pay_detail_suc": lambda t: t.pay_details.select(*facts.PAY_DETAIL_COLUMNS),
    "dwd_trade_order_refund": lambda t: t.refunds.select(*facts.ORDER_REFUND_COLUMNS),
    "dwd_trade_refund_pay_suc": lambda t: facts.refund_payment(t.stored_live, t.dic),
}


def fact_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade fact as a text record of its topic, from one reading of the change feed."""
    t = Tables(spark, tables_dir)
    return fact_records({topic: rows(t) for topic, rows in FACT_TOPICS.items()})


def dashboard_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the four daily summaries, then answers every chart from the stored rows.

    The summaries share one reading of the click log and one of the change feed.
    """
    t = Tables(spark, tables_dir)
    found = {"traffic_window": summaries.traffic_window(t.page_facts),
             "keyword_window": summaries.keyword_window(t.page_facts, t.lexicon),
             "sku_order_window": summaries.sku_order_window(t.order_facts, t.products),
             "province_order_window": summaries.province_order_window(t.order_facts, t.catalogue)}
    return dashboards.daily_charts(*[write_summary_table(spark, rows, name) for name, rows in found.items()])


def late_rows_by_summary(spark: SparkSession, tables_dir: str, delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.late_rows(t.page_recs, t.lexicon, _signups(t.stored_live), facts.cart_add(t.stored, t.dic), t.order_facts, t.pay_facts, t.refund_facts,
                             delay_seconds)
