"""Windowed summaries as streaming aggregations with Spark's event-time watermark.

Page views are counted per page and five-second window with
``withWatermark`` (3 s) and an append-mode window aggregation; each batch of
closed windows is written under the batch id, partitioned by window date.
Spark advances the watermark between micro-batches, so a late row is dropped
once its window has been emitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow import settings
from martflow.functions.timefmt import emission_ms, label
from martflow.operators import clickstream as cs
from martflow.sources.topics import stream_topic_files
from martflow.streaming.microbatch import batch_path, start


def page_view_windows(pages: DataFrame, window_seconds: int = settings.WINDOW_SECONDS,
                      delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Views per page id and window, as a watermarked streaming (or batch) aggregation."""
    et = F.timestamp_millis(F.col("ts"))
    w = F.window("event_time", f"{window_seconds} seconds")
    agg = (pages.withColumn("event_time", et)
           .withWatermark("event_time", f"{delay_seconds} seconds")
           .groupBy(w.alias("w"), F.col("page")["page_id"].alias("page_id"))
           .agg(F.count(F.lit(1)).alias("pv_ct")))
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(label(start_ms).alias("stt"), label(start_ms + window_seconds * 1000).alias("edt"),
                      "page_id", "pv_ct", emission_ms().alias("ts"))


def write_windows(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    (batch.withColumn("dt", F.to_date(F.substring("stt", 1, 10))).write.mode("overwrite")
     .partitionBy("dt").parquet(batch_path(out_dir, batch_id)))


def run_page_views(spark: SparkSession, topic_dir: str, out_dir: str, checkpoint: str,
                   available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the page-view summary over a raw topic folder."""
    raw = stream_topic_files(spark, topic_dir, max_files_per_trigger, starting="earliest")
    pages = cs.page_records(cs.classify(raw).filter(F.col("status") == "valid"))
    windows = page_view_windows(pages)
    return start(windows, lambda df, bid: write_windows(df, bid, out_dir), checkpoint,
                 available_now=available_now, name="page_view_windows")


def traffic_windows(pages: DataFrame, window_seconds: int = settings.WINDOW_SECONDS,
                    delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Traffic per window and segment from a stream of page records with corrected ``is_new``.

    First-of-day visitors come from keyed state per device; visits, views and
    time on page are counted in the same watermarked window aggregation.
    """
    from pyspark.sql import types as T

    from martflow.operators.sequence import session_start
    from martflow.streaming.state import flag_first_of_day

    rows = (pages.withColumn("event_time", F.timestamp_millis("ts"))
            .withWatermark("event_time", f"{delay_seconds} seconds")
            .select("mid", "ts", "event_time", "arrived_at", "topic_partition", "topic_offset",
                    F.col("common")["vc"].alias("vc"), F.col("common")["ch"].alias("ch"),
                    F.col("common")["ar"].alias("ar"), "is_new",
                    session_start(F.col("page")).cast("int").alias("sv"),
                    F.coalesce(F.col("page")["during_time"].try_cast("bigint"), F.lit(0)).alias("dur")))
    schema = T.StructType(rows.schema.fields + [T.StructField("first_of_day", T.IntegerType())])
    keyed = rows.filter(F.col("mid").isNotNull())
    flagged = flag_first_of_day(keyed, "mid", schema, "event_time")
    anonymous = rows.filter(F.col("mid").isNull()).withColumn("first_of_day", F.lit(0))
    w = F.window("event_time", f"{window_seconds} seconds")
    agg = (flagged.unionByName(anonymous)
           .groupBy(w.alias("w"), "vc", "ch", "ar", "is_new")
           .agg(F.sum("first_of_day").cast("bigint").alias("uv_ct"), F.sum("sv").cast("bigint").alias("sv_ct"),
                F.count(F.lit(1)).alias("pv_ct"), F.sum("dur").cast("bigint").alias("dur_sum")))
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(label(start_ms).alias("stt"), label(start_ms + window_seconds * 1000).alias("edt"),
                      "vc", "ch", "ar", "is_new", "uv_ct", "sv_ct", "pv_ct", "dur_sum", emission_ms().alias("ts"))


def sku_order_windows(detail_rows: DataFrame, window_seconds: int = settings.WINDOW_SECONDS) -> DataFrame:
    """Order amounts per product and window from a stream of order-line rows.

    ``detail_rows`` is the output of ``streaming.facts.order_detail_stream``
    (watermarked on the line time ``et``). One row per line is kept before
    summing: a line joined to several activities or coupons repeats its amounts.
    """
    zero = F.lit(0).cast("decimal(16,2)")
    one_per_line = detail_rows.dropDuplicatesWithinWatermark(["id"])
    agg = (one_per_line.groupBy(F.window("et", f"{window_seconds} seconds").alias("w"), "sku_id")
           .agg(F.sum("split_original_amount").cast("decimal(38,2)").alias("original_amount"),
                F.sum(F.coalesce("split_activity_amount", zero)).cast("decimal(38,2)").alias("activity_amount"),
                F.sum(F.coalesce("split_coupon_amount", zero)).cast("decimal(38,2)").alias("coupon_amount"),
                F.sum("split_total_amount").cast("decimal(38,2)").alias("order_amount")))
    return agg.select(F.unix_millis(F.col("w.start")).alias("window_start_ms"), "sku_id", "original_amount",
                      "activity_amount", "coupon_amount", "order_amount")


def write_sku_windows(batch: DataFrame, batch_id: int, catalogue, out_dir: str,
                      window_seconds: int = settings.WINDOW_SECONDS) -> None:
    """Enrich one batch of closed product windows as of their end and write it by window date."""
    from martflow.operators import catalogue as cat

    edt_seconds = (F.col("window_start_ms") + F.lit(window_seconds * 1000)) / 1000
    full = cat.product_attributes(batch, catalogue, "sku_id", edt_seconds)
    out = full.select(
        label(F.col("window_start_ms")).alias("stt"), label(F.col("window_start_ms") + window_seconds * 1000).alias("edt"),
        F.col("tm_id").alias("trademark_id"), F.col("tm_name").alias("trademark_name"), "category1_id",
        "category1_name", "category2_id", "category2_name", "category3_id", "category3_name", "sku_id", "sku_name",
        "spu_id", "spu_name", "original_amount", "activity_amount", "coupon_amount", "order_amount",
        emission_ms().alias("ts"))
    write_windows(out, batch_id, out_dir)


def run_sku_orders(spark: SparkSession, topic_dir: str, dic: DataFrame, out_dir: str, checkpoint: str,
                   catalogue: Callable[[], DataFrame], available_now: bool = False,
                   max_files_per_trigger: int | None = None, delay: str = "15 minutes") -> StreamingQuery:
    """Start the product-sales summary over a change-feed topic folder.

    ``catalogue`` reads the stored catalogue versions (``operators.catalogue.versions``)
    and is called for every batch, so product renames and moves are seen as of
    each window's end without reading the topic again.
    """
    from martflow.sources import changes as ch
    from martflow.streaming.facts import order_detail_stream

    live = ch.live_changes(ch.read_change_feed(stream_topic_files(spark, topic_dir, max_files_per_trigger, starting="earliest")))
    windows = sku_order_windows(order_detail_stream(live, dic, delay=delay))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_sku_windows(batch, batch_id, catalogue(), out_dir)

    return start(windows, write, checkpoint, available_now=available_now, name="sku_order_windows")


def _page_rows(pages: DataFrame, delay_seconds: int) -> DataFrame:
    return (pages.withColumn("event_time", F.timestamp_millis("ts"))
            .withWatermark("event_time", f"{delay_seconds} seconds"))


def page_visitor_windows(pages: DataFrame, window_seconds: int = settings.WINDOW_SECONDS,
                         delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Devices seen for the first time that day on the home page and on a product page, per window."""
    from pyspark.sql import types as T

    from martflow.streaming.state import flag_first_of_day

    rows = (_page_rows(pages, delay_seconds)
            .select("mid", F.col("page")["page_id"].alias("page_id"), "ts", "event_time", "arrived_at",
                    "topic_partition", "topic_offset")
            .filter(F.col("page_id").isin("home", "good_detail") & F.col("mid").isNotNull()))
    schema = T.StructType(rows.schema.fields + [T.StructField("first_of_day", T.IntegerType())])
    firsts = flag_first_of_day(rows, ["mid", "page_id"], schema, "event_time").filter("first_of_day = 1")
    agg = (firsts.groupBy(F.window("event_time", f"{window_seconds} seconds").alias("w"))
           .agg(F.sum((F.col("page_id") == "home").cast("int")).cast("bigint").alias("home_uv_ct"),
                F.sum((F.col("page_id") == "good_detail").cast("int")).cast("bigint").alias("good_detail_uv_ct")))
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(label(start_ms).alias("stt"), label(start_ms + window_seconds * 1000).alias("edt"),
                      "home_uv_ct", "good_detail_uv_ct", emission_ms().alias("ts"))


def login_windows(pages: DataFrame, window_seconds: int = settings.WINDOW_SECONDS,
                  delay_seconds: int = settings.WATERMARK_DELAY_SECONDS,
                  gap_days: int = settings.RETURN_GAP_DAYS) -> DataFrame:
    """Users logging in for the first time that day, and those back after ``gap_days`` or more, per window."""
    from pyspark.sql import types as T

    from martflow.streaming.state import flag_first_of_day

    last = F.col("page")["last_page_id"]
    rows = (_page_rows(pages, delay_seconds)
            .filter(F.col("common")["uid"].isNotNull() & (last.isNull() | (last == "login")))
            .select(F.col("common")["uid"].alias("uid"), "ts", "event_time", "arrived_at",
                    "topic_partition", "topic_offset"))
    schema = T.StructType(rows.schema.fields + [T.StructField("first_of_day", T.IntegerType()),
                                                T.StructField("is_back", T.IntegerType())])
    firsts = flag_first_of_day(rows, "uid", schema, "event_time", back_after_days=gap_days).filter("first_of_day = 1")
    agg = (firsts.groupBy(F.window("event_time", f"{window_seconds} seconds").alias("w"))
           .agg(F.sum("is_back").cast("bigint").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")))
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(label(start_ms).alias("stt"), label(start_ms + window_seconds * 1000).alias("edt"),
                      "back_ct", "uu_ct", emission_ms().alias("ts"))


def register_windows(live: DataFrame, window_seconds: int = settings.WINDOW_SECONDS,
                     delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Sign-ups per window, timed by the user's creation time, from a stream of live changes."""
    from martflow.functions.timefmt import text_time_ms
    from martflow.sources import changes as ch

    rows = (ch.entity(live, "user_info")
            .withColumn("event_ms", text_time_ms(ch.d("create_time")))
            .filter(F.col("event_ms").isNotNull())
            .withColumn("event_time", F.timestamp_millis("event_ms"))
            .withWatermark("event_time", f"{delay_seconds} seconds"))
    agg = (rows.groupBy(F.window("event_time", f"{window_seconds} seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("register_ct")))
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(label(start_ms).alias("stt"), label(start_ms + window_seconds * 1000).alias("edt"),
                      "register_ct", emission_ms().alias("ts"))


def cart_user_windows(feed: DataFrame, dic: DataFrame, window_seconds: int = settings.WINDOW_SECONDS,
                      delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Users adding to a cart for the first time that day, per window, from a stream of changes."""
    from pyspark.sql import types as T

    from martflow.plans.facts import cart_add
    from martflow.streaming.state import flag_first_of_day

    adds = (cart_add(feed, dic).filter(F.col("user_id").isNotNull())
            .withColumn("ts_ms", F.col("ts") * 1000)
            .withColumn("event_time", F.timestamp_seconds("ts"))
            .withWatermark("event_time", f"{delay_seconds} seconds")
            .select("user_id", "ts_ms", "event_time", "arrived_at", "topic_partition", "topic_offset"))
    schema = T.StructType(adds.schema.fields + [T.StructField("first_of_day", T.IntegerType())])
    firsts = flag_first_of_day(adds, "user_id", schema, "event_time", ts_col="ts_ms").filter("first_of_day = 1")
    agg = (firsts.groupBy(F.window("event_time", f"{window_seconds} seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("cart_add_uu_ct")))
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(label(start_ms).alias("stt"), label(start_ms + window_seconds * 1000).alias("edt"),
                      "cart_add_uu_ct", emission_ms().alias("ts"))
