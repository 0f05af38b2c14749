"""Five-second windowed summaries of traffic, users and trade.

Inputs are page or start records (``martflow.operators.clickstream``) or
detail facts (``martflow.plans.facts``), each carrying the arrival columns of
its source record. Per-row flags (first of day, first ever, returning) are
decided over all rows; late rows are then dropped; the rest is summed per
window with partial aggregation. Dimension attributes are looked up after
aggregation, once per summary row, in the catalogue as of the window end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow import settings
from martflow.functions.relational import arrival_order
from martflow.functions.timefmt import seconds_to_ms, window_start_ms
from martflow.functions.tokenize import tokens_of
from martflow.operators import catalogue as cat
from martflow.operators.eventtime import mark_late, stamp_windows, tumble
from martflow.operators.product_history import with_product
from martflow.operators.sequence import first_of_day, first_ever, returning_flags, session_start

POSITION = ["topic_partition", "topic_offset"]
ARRIVAL = arrival_order()
SECONDS = settings.WINDOW_SECONDS
# A payment row: an order line and the payment change, since an order can be paid more than once.
PAYMENT_ROW = ["order_detail_id", *POSITION]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _edt_seconds() -> Column:
    return (F.col("window_start_ms") + F.lit(SECONDS * 1000)) / 1000


def traffic_window(page_recs: DataFrame) -> DataFrame:
    """Visitors, visits, views and time on page per window and app segment."""
    common, page = F.col("common"), F.col("page")
    views = page_recs.select(*ARRIVAL, "mid", "ts", common["vc"].alias("vc"), common["ch"].alias("ch"), common["ar"].alias("ar"), "is_new",
                             session_start(page).alias("opens"),
                             F.coalesce(page["during_time"].try_cast("bigint"), F.lit(0)).alias("during"))
    flagged = first_of_day(views, "mid", "ts", ["ts", *ARRIVAL], POSITION)
    out = tumble(mark_late(flagged, "ts").filter(~F.col("late")), "ts", ["vc", "ch", "ar", "is_new"], [
        F.sum("first_of_day").cast("bigint").alias("uv_ct"), _count_if(F.col("opens")).alias("sv_ct"),
        F.count(F.lit(1)).alias("pv_ct"), F.sum("during").cast("bigint").alias("dur_sum")])
    return out.select("stt", "edt", "vc", "ch", "ar", "is_new", "uv_ct", "sv_ct", "pv_ct", "dur_sum", "ts")


def page_visitors_window(page_recs: DataFrame) -> DataFrame:
    """Devices seen for the first time that day on the home page and on a product page."""
    views = page_recs.select(*ARRIVAL, "mid", "ts", F.col("page")["page_id"].alias("page_id"))
    shown = mark_late(views, "ts").filter(F.col("page_id").isin("home", "good_detail"))
    flagged = first_of_day(shown, "mid", "ts", ["ts", *ARRIVAL], POSITION, extra_group=["page_id"])
    kept = flagged.filter(~F.col("late") & (F.col("first_of_day") == 1))
    out = tumble(kept, "ts", [], [
        _count_if(F.col("page_id") == "home").alias("home_uv_ct"),
        _count_if(F.col("page_id") == "good_detail").alias("good_detail_uv_ct")])
    return (out.filter((F.col("home_uv_ct") > 0) | (F.col("good_detail_uv_ct") > 0))
            .select("stt", "edt", "home_uv_ct", "good_detail_uv_ct", "ts"))


def is_login() -> Column:
    """A signed-in visit start or a login: uid present, previous page absent, null or 'login'."""
    last = F.col("page")["last_page_id"]
    return F.col("common")["uid"].isNotNull() & (last.isNull() | (last == "login"))


def login_rows(page_recs: DataFrame) -> DataFrame:
    return page_recs.filter(is_login()).select(*ARRIVAL, "ts", F.col("common")["uid"].alias("uid"), F.col("page")["last_page_id"].alias("last_page_id"))


def _login_flags(logins: DataFrame) -> DataFrame:
    return returning_flags(logins, "uid", "ts", ["ts", *ARRIVAL], POSITION)


def login_flags(page_recs: DataFrame) -> DataFrame:
    return _login_flags(login_rows(page_recs))


def login_window(page_recs: DataFrame) -> DataFrame:
    """Users logging in for the first time that day, and those returning after a long gap."""
    uid = F.when(is_login(), F.col("common")["uid"]).alias("uid")
    logins = mark_late(page_recs.select(*ARRIVAL, "ts", uid), "ts").filter(F.col("uid").isNotNull())
    kept = _login_flags(logins).filter(~F.col("late") & (F.col("first_of_day") == 1))
    out = tumble(kept, "ts", [], [F.sum("is_back").cast("bigint").alias("back_ct"),
                                  F.count(F.lit(1)).alias("uu_ct")])
    return out.select("stt", "edt", "back_ct", "uu_ct", "ts")


def is_search() -> Column:
    """A search result page reached from the search box or home page."""
    p = F.col("page")
    return p["last_page_id"].isin("search", "home") & (p["item_type"] == "keyword") & p["item"].isNotNull()


def searches(page_recs: DataFrame) -> DataFrame:
    """Search result pages with the searched text."""
    return page_recs.filter(is_search()).withColumn("keyword", F.col("page")["item"])


def search_tokens(search_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per search and distinct token. Many searches share a text, which is cut once."""
    tokens = tokens_of(search_rows, lexicon, "keyword")
    return search_rows.join(tokens, "keyword").drop("keyword").select("*", F.explode("tokens").alias("keyword")).drop("tokens")


def keyword_window(page_recs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Searches per token and window; rows of late records count nowhere."""
    # Only what lateness and the searches need is passed on.
    text = F.when(is_search(), F.col("page")["item"]).alias("keyword")
    kept = mark_late(page_recs.select(*ARRIVAL, "ts", text), "ts").filter(~F.col("late") & F.col("keyword").isNotNull())
    out = tumble(search_tokens(kept.select("ts", "window_start_ms", "keyword"), lexicon), "ts", ["keyword"],
                 [F.count(F.lit(1)).alias("keyword_count")])
    return out.select("stt", "edt", "keyword", "keyword_count", "ts")


def page_view_counts(page_recs: DataFrame) -> DataFrame:
    """Views per page id and window, late rows excluded."""
    views = page_recs.select(*ARRIVAL, "ts", F.col("page")["page_id"].alias("page_id"))
    out = tumble(mark_late(views, "ts").filter(~F.col("late")), "ts", ["page_id"], [F.count(F.lit(1)).alias("pv_ct")], stamp=False)
    return out.select("stt", "edt", "page_id", "pv_ct")


def start_counts(start_recs: DataFrame) -> DataFrame:
    """App starts per window; lateness judged over start records."""
    kept = mark_late(start_recs.select(*ARRIVAL, "ts"), "ts").filter(~F.col("late"))
    out = tumble(kept, "ts", [], [F.count(F.lit(1)).alias("start_ct")], stamp=False)
    return out.select("stt", "edt", "start_ct")


def register_window(signups: DataFrame) -> DataFrame:
    """Sign-ups per window by creation time (``event_ms``)."""
    kept = mark_late(signups, "event_ms").filter(~F.col("late"))
    out = tumble(kept, "event_ms", [], [F.count(F.lit(1)).alias("register_ct")])
    return out.select("stt", "edt", "register_ct", "ts")


def cart_users_window(adds: DataFrame) -> DataFrame:
    """Users adding to a cart for the first time that day."""
    rows = adds.withColumn("ts_ms", seconds_to_ms(F.col("ts")))
    flagged = first_of_day(rows, "user_id", "ts_ms", ["ts", *ARRIVAL], POSITION)
    kept = mark_late(flagged, "ts_ms").filter(~F.col("late") & (F.col("first_of_day") == 1))
    out = tumble(kept, "ts_ms", [], [F.count(F.lit(1)).alias("cart_add_uu_ct")])
    return out.select("stt", "edt", "cart_add_uu_ct", "ts")


def first_payments(pays: DataFrame) -> DataFrame:
    """Payment rows with ``first_ever`` per user."""
    return first_ever(pays, "user_id", ["ts", *ARRIVAL, "order_detail_id"], PAYMENT_ROW)


def paying_users_window(pays: DataFrame) -> DataFrame:
    """Users paying for the first time that day, and for the first time ever."""
    rows = first_payments(pays).withColumn("ts_ms", seconds_to_ms(F.col("ts")))
    flagged = first_of_day(rows, "user_id", "ts_ms", ["ts", *ARRIVAL, "order_detail_id"], PAYMENT_ROW)
    marked = mark_late(flagged, "ts_ms", order=[*ARRIVAL, "order_detail_id"])
    kept = marked.filter(~F.col("late") & (F.col("first_of_day") == 1))
    out = tumble(kept, "ts_ms", [], [F.count(F.lit(1)).alias("payment_suc_unique_user_count"),
                                     F.sum("first_ever").cast("bigint").alias("payment_suc_new_user_count")])
    return out.select("stt", "edt", "payment_suc_unique_user_count", "payment_suc_new_user_count", "ts")


def _on_time_ms(rows: DataFrame, order=None) -> DataFrame:
    r = rows.withColumn("ts_ms", seconds_to_ms(F.col("ts")))
    return mark_late(r, "ts_ms", order=order).filter(~F.col("late"))


def sku_order_window(details: DataFrame, products: DataFrame) -> DataFrame:
    """Order amounts per product and window, with product, brand and category attributes."""
    kept = _on_time_ms(details)
    zero = F.lit(0).cast("decimal(16,2)")
    agg = tumble(kept, "ts_ms", ["sku_id"], [
        F.sum("split_original_amount").cast("decimal(38,2)").alias("original_amount"),
        F.sum(F.coalesce("split_activity_amount", zero)).cast("decimal(38,2)").alias("activity_amount"),
        F.sum(F.coalesce("split_coupon_amount", zero)).cast("decimal(38,2)").alias("coupon_amount"),
        F.sum("split_total_amount").cast("decimal(38,2)").alias("order_amount")])
    full = with_product(agg, products, F.col("sku_id"), _edt_seconds())
    return full.select(
        "stt", "edt", F.col("tm_id").alias("trademark_id"), F.col("tm_name").alias("trademark_name"),
        "category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
        "category3_name", "sku_id", "sku_name", "spu_id", "spu_name", "original_amount",
        "activity_amount", "coupon_amount", "order_amount", "ts")


def province_order_window(details: DataFrame, catalogue) -> DataFrame:
    """Distinct orders and order amount per province and window, with province name."""
    kept = _on_time_ms(details)
    agg = tumble(kept, "ts_ms", ["province_id"], [
        F.count_distinct("order_id").alias("order_count"),
        F.sum("split_total_amount").cast("decimal(38,2)").alias("order_amount")])
    named = cat.lookup(agg, catalogue, "base_province", F.col("province_id"), _edt_seconds(),
                       {"province_name": "name"}, "_pv")
    return named.select("stt", "edt", "province_id", "province_name",
                        F.col("order_count").cast("bigint"), "order_amount", "ts")


def order_counts_by_province(details: DataFrame) -> DataFrame:
    """Exact distinct orders per province and window; no lateness rule."""
    r = details.withColumn("ts_ms", seconds_to_ms(F.col("ts")))
    out = tumble(r, "ts_ms", ["province_id"], [F.count_distinct("order_id").alias("order_count")], stamp=False)
    return out.select("stt", "edt", "province_id", F.col("order_count").cast("bigint"))


def refund_window(refunds: DataFrame, products: DataFrame) -> DataFrame:
    """Refunded orders per brand, category and user in each window.

    Order ids are first reduced to distinct (window, user, product, order),
    then mapped to brand and categories as of the window end and counted.
    """
    kept = _on_time_ms(refunds)
    base = (kept.withColumn("window_start_ms", window_start_ms(F.col("ts_ms")))
            .select("window_start_ms", "user_id", "sku_id", "order_id").distinct())
    attrs = with_product(base, products, F.col("sku_id"), _edt_seconds()).withColumnsRenamed({"tm_id": "trademark_id", "tm_name": "trademark_name"})
    # An id has one name at a time.
    names = [F.max(name).alias(name) for name in ("trademark_name", "category3_name", "category2_name", "category1_name")]
    agg = tumble(attrs, "ts_ms", ["user_id", "trademark_id", "category3_id", "category2_id", "category1_id"],
                 [F.count_distinct("order_id").alias("refund_count"), *names])
    return agg.select(
        "stt", "edt", "trademark_id", "trademark_name", "category1_id", "category1_name", "category2_id",
        "category2_name", "category3_id", "category3_name", "user_id",
        F.col("refund_count").cast("bigint"), "ts")


def window_stamps(valid_recs: DataFrame, zone: str = "UTC") -> DataFrame:
    return stamp_windows(valid_recs, "ts", zone=zone)
