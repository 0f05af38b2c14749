"""Trade detail facts built from the change feed.

Each builder takes live changes (``martflow.sources.changes.live_changes``)
and the code dictionary, and returns fact rows plus the arrival columns of
the change that drives each row (``arrived_at``, ``topic_partition``,
``topic_offset``), which the windowed summaries use to judge lateness.

Two-sided joins are equi-joins on the order id with an event-time bound, so
they shuffle on the order id (or broadcast when adaptive execution finds a
side small), as do the dictionary lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow import settings
from martflow.functions.relational import (arrival_order, first_arrival_desc, first_copy, latest)
from martflow.functions.timefmt import seconds_to_ms, text_date
from martflow.sources.changes import amount, d, entity, o, of_tables, quantity

ARRIVAL = arrival_order()


def _arrival(prefix: str) -> list[Column]:
    return [F.col(c).alias(f"{prefix}{c}") for c in ARRIVAL]


def _within(a: str, b: str, seconds: int) -> Column:
    return F.abs(F.col(a) - F.col(b)) <= seconds


def date_of(text: Column) -> Column:
    """``yyyy-MM-dd`` of ``yyyy-MM-dd HH:mm:ss`` text."""
    return text_date(text)


def names(dic: DataFrame, code_col: str, name_col: str) -> tuple[DataFrame, Column]:
    """The dictionary as a join side for ``code_col``."""
    side = dic.select(F.col("dic_code").alias(f"_{code_col}_code"), F.col("dic_name").alias(name_col))
    return side, F.col(code_col) == F.col(f"_{code_col}_code")


def lookup_name(df: DataFrame, dic: DataFrame, code_col: str, name_col: str, how: str = "inner") -> DataFrame:
    side, cond = names(dic, code_col, name_col)
    return df.join(side, cond, how).drop(f"_{code_col}_code")


def order_lines(live: DataFrame) -> DataFrame:
    """Order-line inserts (snapshot rows excluded), typed."""
    return entity(live, "order_detail").select(
        "topic_partition", "topic_offset", "arrived_at",
        d("id").alias("id"), d("order_id").alias("order_id"), d("sku_id").alias("sku_id"),
        d("sku_name").alias("sku_name"), d("create_time").alias("create_time"),
        d("source_id").alias("source_id"), d("source_type").alias("source_type"),
        quantity(d("sku_num")).alias("sku_num"), amount(d("order_price")).alias("order_price"),
        amount(d("split_total_amount")).alias("split_total_amount"),
        amount(d("split_activity_amount")).alias("split_activity_amount"),
        amount(d("split_coupon_amount")).alias("split_coupon_amount"), "ts")


def order_inserts(live: DataFrame) -> DataFrame:
    return entity(live, "order_info").select(
        d("id").alias("o_id"), d("user_id").alias("o_user_id"),
        d("province_id").alias("o_province_id"), F.col("ts").alias("o_ts"), *_arrival("o_"))


def status_updates(live: DataFrame, status: str) -> DataFrame:
    """Order updates that set ``order_status`` to ``status`` from a non-null value."""
    return (entity(live, "order_info", raw_types=("update",))
            .filter(F.map_contains_key("old", "order_status") & o("order_status").isNotNull()
                    & (d("order_status") == status)))


def _with_latest(lines: DataFrame, side: DataFrame, side_key: str, side_ts: str, bound: int,
                 order: list[str]) -> DataFrame:
    """Each line (one row per id) with the latest ``side`` row of its id within ``bound`` seconds, if any."""
    pairs = lines.join(side, (F.col("id") == F.col(side_key)) & _within("ts", side_ts, bound), "left")
    return latest(pairs, ["id"], order)


def order_detail(live: DataFrame, dic: DataFrame, bound: int = settings.ORDER_JOIN_BOUND) -> DataFrame:
    """Order-line facts: line, its order, activity, coupon and source-type name.

    One row per line id. The line must have an order insert within ``bound``
    seconds and a known source type; activity and coupon are the latest
    within ``bound`` seconds, else null.
    """
    lines = order_lines(live)
    orders = order_inserts(live)
    matched = lines.join(orders, (F.col("order_id") == F.col("o_id")) & _within("ts", "o_ts", bound))
    # Copies of a line share its ts: the first to arrive stands for them.
    one = latest(matched, ["id"], ["ts", *first_arrival_desc(), "o_ts", *[f"o_{c}" for c in ARRIVAL]])
    one = lookup_name(one, dic, "source_type", "source_type_name")
    acts = entity(live, "order_detail_activity").select(
        d("order_detail_id").alias("a_line"), d("activity_id").alias("activity_id"),
        d("activity_rule_id").alias("activity_rule_id"), F.col("ts").alias("a_ts"), *_arrival("a_"))
    coups = entity(live, "order_detail_coupon").select(
        d("order_detail_id").alias("c_line"), d("coupon_id").alias("coupon_id"),
        F.col("ts").alias("c_ts"), *_arrival("c_"))
    out = _with_latest(one, acts, "a_line", "a_ts", bound, ["a_ts", *[f"a_{c}" for c in ARRIVAL]])
    out = _with_latest(out, coups, "c_line", "c_ts", bound, ["c_ts", *[f"c_{c}" for c in ARRIVAL]])
    original = F.try_multiply(F.col("sku_num").cast("decimal(10,0)"), F.col("order_price")).try_cast("decimal(16,2)")
    return out.select(
        "id", "order_id", F.col("o_user_id").alias("user_id"), "sku_id", "sku_name",
        F.col("o_province_id").alias("province_id"), "activity_id", "activity_rule_id", "coupon_id",
        date_of(F.col("create_time")).alias("date_id"), "create_time", "source_id", "source_type",
        "source_type_name", "sku_num", original.alias("split_original_amount"),
        "split_activity_amount", "split_coupon_amount", "split_total_amount", "ts", *ARRIVAL)


ORDER_DETAIL_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
    "activity_rule_id", "coupon_id", "date_id", "create_time", "source_id", "source_type",
    "source_type_name", "sku_num", "split_original_amount", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "ts"]


def cancel_detail(details: DataFrame, live: DataFrame, bound: int = settings.CANCEL_JOIN_BOUND) -> DataFrame:
    """One row per line of an order cancelled within ``bound`` seconds of the line."""
    cancels = (status_updates(live, settings.STATUS_CANCELLED)
               .select(d("id").alias("x_order"), d("user_id").alias("x_user_id"),
                       d("province_id").alias("x_province_id"), d("operate_time").alias("cancel_time"),
                       F.col("ts").alias("x_ts"))
               .dropDuplicates())
    j = details.join(cancels, (F.col("order_id") == F.col("x_order")) & _within("ts", "x_ts", bound))
    return j.select(
        "id", "order_id", F.col("x_user_id").alias("user_id"), "sku_id", "sku_name",
        F.col("x_province_id").alias("province_id"), "activity_id", "activity_rule_id", "coupon_id",
        date_of(F.col("cancel_time")).alias("date_id"), "cancel_time", "source_id",
        F.col("source_type").alias("source_type_code"), "source_type_name", "sku_num",
        "split_original_amount", "split_activity_amount", "split_coupon_amount",
        "split_total_amount", F.col("x_ts").alias("ts"))


def pay_detail(details: DataFrame, live: DataFrame, dic: DataFrame,
               bound: int = settings.PAYMENT_JOIN_BOUND) -> DataFrame:
    """One row per line of a paid order (every payment insert is a success)."""
    pays = (entity(live, "payment_info")
            .select(d("id").alias("p_id"), d("order_id").alias("p_order"),
                    d("payment_type").alias("payment_type_code"), d("callback_time").alias("callback_time"),
                    F.col("ts").alias("p_ts"), *ARRIVAL))
    pays = first_copy(pays, ["p_id", "p_order", "payment_type_code", "callback_time", "p_ts"])
    pays = pays.select(*[c for c in pays.columns if c not in ARRIVAL],
                       *[F.col(c).alias(f"p_{c}") for c in ARRIVAL])
    pays = lookup_name(pays, dic, "payment_type_code", "payment_type_name")
    j = details.join(pays, (F.col("order_id") == F.col("p_order")) & _within("ts", "p_ts", bound))
    return j.select(
        F.col("id").alias("order_detail_id"), "order_id", "user_id", "sku_id", "sku_name",
        "province_id", "activity_id", "activity_rule_id", "coupon_id", "payment_type_code",
        "payment_type_name", "callback_time", "source_id",
        F.col("source_type").alias("source_type_code"), "source_type_name", "sku_num",
        "split_original_amount", "split_activity_amount", "split_coupon_amount",
        F.col("split_total_amount").alias("split_payment_amount"), F.col("p_ts").alias("ts"),
        *[F.col(f"p_{c}").alias(c) for c in ARRIVAL])


PAY_DETAIL_COLUMNS = [
    "order_detail_id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
    "activity_rule_id", "coupon_id", "payment_type_code", "payment_type_name", "callback_time",
    "source_id", "source_type_code", "source_type_name", "sku_num", "split_original_amount",
    "split_activity_amount", "split_coupon_amount", "split_payment_amount", "ts"]


def order_refund(live: DataFrame, dic: DataFrame, bound: int = settings.REFUND_JOIN_BOUND) -> DataFrame:
    """Refund requests with the order's province and the refund type and reason names.

    Of several status updates within ``bound`` seconds the latest gives the province.
    """
    refunds = (entity(live, "order_refund_info")
               .select(d("id").alias("id"), d("user_id").alias("user_id"), d("order_id").alias("order_id"),
                       d("sku_id").alias("sku_id"), d("create_time").alias("create_time"),
                       d("refund_type").alias("refund_type_code"),
                       d("refund_reason_type").alias("refund_reason_type_code"),
                       d("refund_reason_txt").alias("refund_reason_txt"),
                       quantity(d("refund_num")).alias("refund_num"),
                       amount(d("refund_amount")).alias("refund_amount"), "ts", *ARRIVAL))
    refunds = first_copy(refunds, ["id", "user_id", "order_id", "sku_id", "create_time", "refund_type_code",
                                   "refund_reason_type_code", "refund_reason_txt", "refund_num",
                                   "refund_amount", "ts"])
    updates = (status_updates(live, settings.STATUS_REFUNDING)
               .select(d("id").alias("u_order"), d("province_id").alias("province_id"),
                       F.col("ts").alias("u_ts"))
               .dropDuplicates())
    j = latest(refunds.join(updates, (F.col("order_id") == F.col("u_order")) & _within("ts", "u_ts", bound)),
               ["topic_partition", "topic_offset"], ["u_ts", "province_id"])
    j = lookup_name(j, dic, "refund_type_code", "refund_type_name")
    j = lookup_name(j, dic, "refund_reason_type_code", "refund_reason_type_name")
    return j.select(
        "id", "user_id", "order_id", "sku_id", "province_id", date_of(F.col("create_time")).alias("date_id"),
        "create_time", "refund_type_code", "refund_type_name", "refund_reason_type_code",
        "refund_reason_type_name", "refund_reason_txt", "refund_num", "refund_amount", "ts", *ARRIVAL)


ORDER_REFUND_COLUMNS = [
    "id", "user_id", "order_id", "sku_id", "province_id", "date_id", "create_time", "refund_type_code",
    "refund_type_name", "refund_reason_type_code", "refund_reason_type_name", "refund_reason_txt",
    "refund_num", "refund_amount", "ts"]


def refund_payment(live: DataFrame, dic: DataFrame) -> DataFrame:
    """Refund payments joined with their refund request and the refunded order.

    No time bound and no status filter: every change of a refund joins, as
    the job has always run. Identical repeated deliveries count once.
    """
    pays = (of_tables(live, "refund_payment")
            .select(d("id").alias("id"), d("order_id").alias("order_id"), d("sku_id").alias("sku_id"),
                    d("payment_type").alias("payment_type_code"), d("callback_time").alias("callback_time"),
                    amount(d("total_amount")).alias("refund_amount"), "ts", "raw_type",
                    F.to_json("data").alias("_image"))
            .dropDuplicates(["raw_type", "ts", "_image"]).drop("raw_type", "_image"))
    reqs = (of_tables(live, "order_refund_info")
            .select(d("order_id").alias("r_order"), d("sku_id").alias("r_sku"), d("user_id").alias("r_user_id"),
                    quantity(d("refund_num")).alias("refund_num"), F.col("ts").alias("r_ts"),
                    F.col("raw_type").alias("r_type"), F.to_json("data").alias("_image"))
            .dropDuplicates(["r_type", "r_ts", "_image"]).drop("r_type", "_image"))
    orders = (status_updates(live, settings.STATUS_REFUNDED)
              .select(d("id").alias("x_order"), d("province_id").alias("province_id"),
                      F.col("ts").alias("x_ts"), F.to_json("data").alias("_image"),
                      F.to_json("old").alias("_old"))
              .dropDuplicates(["x_ts", "_image", "_old"]).drop("_image", "_old", "x_ts"))
    pays = lookup_name(pays, dic, "payment_type_code", "payment_type_name")
    j = (pays.join(reqs, (F.col("order_id") == F.col("r_order")) & (F.col("sku_id") == F.col("r_sku")))
         .join(orders, F.col("order_id") == F.col("x_order")))
    return j.select(
        "id", F.col("r_user_id").alias("user_id"), "order_id", "sku_id", "province_id", "payment_type_code",
        "payment_type_name", date_of(F.col("callback_time")).alias("date_id"), "callback_time", "refund_num",
        "refund_amount", "ts")


def cart_add(feed: DataFrame, dic: DataFrame, database: str = settings.DATABASE) -> DataFrame:
    """Cart-add facts: quantity added by an insert, or by an update that raised it."""
    carts = of_tables(feed, "cart_info").filter((F.col("database") == database) & F.col("type").isin("insert", "update"))
    new, old = quantity(d("sku_num")), quantity(o("sku_num"))
    added = (F.when(F.col("type") == "insert", new)
             .when(F.map_contains_key(F.coalesce(F.col("old"), F.create_map().cast("map<string,string>")),
                                      "sku_num") & (new > old), new - old))
    out = (carts.withColumn("sku_num", added).filter(F.col("sku_num").isNotNull())
           .select("topic_partition", "topic_offset", "arrived_at", d("id").alias("id"),
                   d("user_id").alias("user_id"), d("sku_id").alias("sku_id"),
                   d("source_id").alias("source_id"), d("source_type").alias("source_type_code"),
                   "sku_num", "ts"))
    return lookup_name(out, dic, "source_type_code", "source_type_name", how="left")


CART_ADD_COLUMNS = ["topic_partition", "topic_offset", "id", "user_id", "sku_id", "source_id",
                    "source_type_code", "source_type_name", "sku_num", "ts"]


def order_measures(details: DataFrame) -> DataFrame:
    """Order-line amounts ready for summing: decimals, missing discounts as 0, ms time."""
    zero = F.lit(0).cast("decimal(16,2)")
    return details.select(
        "id", "order_id", "sku_id", "province_id",
        F.col("split_original_amount").alias("original_amount"),
        F.coalesce("split_activity_amount", zero).alias("activity_amount"),
        F.coalesce("split_coupon_amount", zero).alias("coupon_amount"),
        F.col("split_total_amount").alias("order_amount"),
        (seconds_to_ms(F.col("ts"))).alias("ts_ms"), *ARRIVAL)
