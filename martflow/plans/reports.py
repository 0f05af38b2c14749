"""Reports across clickstream and trade: visits, retention, product funnel, order tracking and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow import settings
from martflow.functions.json_text import element_maps, restrict_keys, split_list
from martflow.functions.relational import arrival_order, first_copy, latest
from martflow.functions.timefmt import seconds_to_ms, utc_day_ms
from martflow.operators import clickstream as cs
from martflow.operators.eventtime import mark_late
from martflow.operators.sequence import session_start
from martflow.plans.facts import order_inserts, order_lines
from martflow.plans.jobs import window_date, write_once
from martflow.plans.summaries import is_search, search_tokens, searches
from martflow.sources.changes import amount, d, entity, of_tables

ARRIVAL = arrival_order()

# Catalogue tables whose versions the history keeps.
HISTORY_TABLES = (*settings.CATALOGUE_TABLES, "base_region", "activity_info", "coupon_info")

# Order status codes in the order of an order's life, with the column that holds when each was reached.
STATUS_TIMES = {"1001": "created_ts", "1002": "paid_ts", "1003": "cancelled_ts", "1004": "finished_ts",
                "1005": "refund_requested_ts", "1006": "refunded_ts"}


DAY_MS = 86_400_000
# The first and last instant of the years 1 to 9999.
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)


def dimension_history(live: DataFrame) -> DataFrame:
    """Every version of each catalogue row with the span ``[valid_from, valid_to)`` in which it held."""
    rows = (of_tables(live, *HISTORY_TABLES).filter(d("id").isNotNull() & F.col("ts").isNotNull())
            .select("table_name", d("id").alias("id"), F.col("ts").alias("valid_from"), *ARRIVAL, "data"))
    last = latest(rows, ["table_name", "id", "valid_from"], ARRIVAL)
    following = F.lead("valid_from").over(Window.partitionBy("table_name", "id").orderBy("valid_from"))
    return last.select("table_name", "id", "valid_from", following.alias("valid_to"), "data")


def dimension_rebuild(live: DataFrame, rules: DataFrame) -> DataFrame:
    """Contents of every dimension table from the full history under ``rules`` (the rules in force)."""
    wanted = (rules.filter((F.col("sink_type") == "dim") & (F.col("source_type") == "ALL"))
              .select(F.col("source_table").alias("table_name"), "sink_table", "sink_columns"))
    rows = (live.join(wanted.select("table_name").distinct(), "table_name", "left_semi").filter(d("id").isNotNull())
            .select("table_name", d("id").alias("id"), "ts", *ARRIVAL, "data"))
    return (latest(rows, ["table_name", "id"], ["ts", *ARRIVAL]).join(wanted, "table_name")
            .select("sink_table", "id", restrict_keys(F.col("data"), split_list(F.col("sink_columns"))).alias("fields")))


def order_lifecycle(live: DataFrame) -> DataFrame:
    """One row per order: its current state and when it first reached each state."""
    rows = (of_tables(live, "order_info").filter(d("id").isNotNull() & F.col("ts").isNotNull())
            .select(d("id").alias("order_id"), d("user_id").alias("user_id"), d("province_id").alias("province_id"),
                    d("order_status").alias("order_status"), amount(d("total_amount")).alias("total_amount"), "ts", *ARRIVAL))
    current = ["user_id", "province_id", "order_status", "total_amount"]
    reached = [F.min(F.when(F.col("order_status") == code, F.col("ts"))).alias(name) for code, name in STATUS_TIMES.items()]
    found = rows.groupBy("order_id").agg(F.max_by(F.struct(*current), F.struct("ts", *ARRIVAL)).alias("now"), *reached)
    return found.select("order_id", *[f"now.{c}" for c in current], *STATUS_TIMES.values(),
                        (F.col("paid_ts") - F.col("created_ts")).alias("seconds_to_pay"))


def visit_pages(topic: DataFrame) -> DataFrame:
    """Page views of devices with the number of their ``visit``; a view without a previous page opens the next one.

    Visits are numbered within each day first and then across days, so a
    device with very many views is spread over its days.
    """
    pages = cs.page_records(cs.valid_records(first_copy(topic.filter(F.col("value").isNotNull()), ["value"])))
    pages = pages.filter(F.col("mid").isNotNull()).select(
        "mid", "ts", *ARRIVAL, "page", "actions", F.col("common")["uid"].alias("uid"), F.floor(F.col("ts") / DAY_MS).alias("day"),
        session_start(F.col("page")).cast("int").alias("opens"))
    within = Window.partitionBy("mid", "day").orderBy("ts", *ARRIVAL)
    earlier = Window.partitionBy("mid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = (pages.groupBy("mid", "day").agg(F.sum("opens").alias("n"))
              .select("mid", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (pages.withColumn("so_far", F.sum("opens").over(within)).join(opened, ["mid", "day"])
            .withColumn("visit", F.col("so_far") + F.col("before")))


def visit_table(topic: DataFrame) -> DataFrame:
    """One row per device and visit: its user, times, first and last page, views and searches."""
    order = F.struct("ts", *ARRIVAL)
    page = F.col("page")
    return visit_pages(topic).groupBy("mid", "visit").agg(
        F.min_by("uid", F.when(F.col("uid").isNotNull(), order)).alias("uid"),
        F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms"),
        F.min_by(page["page_id"], order).alias("entry_page"), F.max_by(page["page_id"], order).alias("exit_page"),
        F.count("*").alias("page_views"),
        F.sum(F.coalesce(page["during_time"].try_cast("bigint"), F.lit(0))).alias("duration_ms"),
        F.count_if(is_search()).alias("searches"))


def user_retention(logins: DataFrame) -> DataFrame:
    """Of the users first seen signed in on a day, how many come back on each later day."""
    days = logins.select("uid", utc_day_ms(F.col("ts")).alias("day")).distinct()
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("uid")))
    active = (first.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_number"))
              .agg(F.count("*").alias("active_users")))
    users = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return (active.withColumn("cohort_users", users)
            .select("cohort_day", "day_number", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def product_funnel(valid: DataFrame, carts: DataFrame, details: DataFrame, pays: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product and day: displays, views, cart adds, order lines and amounts ordered, paid and claimed back.

    Each source is summed by product and day before the sources meet.
    """
    counts, amounts = ["displays", "views", "cart_adds", "order_lines"], ["order_amount", "paid_amount", "refund_amount"]

    def part(rows: DataFrame, sku: Column, day: Column, **measures: Column) -> DataFrame:
        found = rows.select(day.alias("day"), sku.alias("sku_id"), *[m.alias(n) for n, m in measures.items()])
        sums = [F.sum(n).cast("bigint" if n in counts else "decimal(38,2)").alias(n) for n in measures]
        return found.filter(F.col("sku_id").isNotNull()).groupBy("day", "sku_id").agg(*sums)

    one, ms = F.lit(1), utc_day_ms(F.col("ts"))
    seconds = utc_day_ms(seconds_to_ms(F.col("ts")))
    shown = (valid.filter(F.col("start").isNull() & F.col("displays").isNotNull())
             .select("ts", F.explode(element_maps(F.col("displays"))).alias("e")).filter(F.col("e")["item_type"] == "sku_id"))
    page = F.col("page")
    viewed = cs.page_records(valid).filter((page["page_id"] == "good_detail") & (page["item_type"] == "sku_id"))
    sku = F.col("sku_id")
    parts = [part(shown, F.col("e")["item"], ms, displays=one), part(viewed, page["item"], ms, views=one),
             part(carts, sku, seconds, cart_adds=one),
             part(details, sku, seconds, order_lines=one, order_amount=F.col("split_total_amount")),
             part(pays, sku, seconds, paid_amount=F.col("split_payment_amount")),
             part(refunds, sku, seconds, refund_amount=F.col("refund_amount"))]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("day", "sku_id").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in counts],
        *[F.coalesce(F.sum(n), F.lit(0)).cast("decimal(38,2)").alias(n) for n in amounts])


def sales_reconciliation(live: DataFrame, details: DataFrame) -> DataFrame:
    """Order lines and their amount per day, by whether the sales summary counts them or why not."""
    copies = order_lines(live).filter(F.col("id").isNotNull()).select(
        "id", F.struct("order_id", "ts", F.coalesce("split_total_amount", F.lit(0)).alias("amount")).alias("line"), *ARRIVAL)
    lines = copies.groupBy("id").agg(F.min_by("line", F.struct(*ARRIVAL)).alias("line")).select("id", "line.*")
    ordered = (lines.join(order_inserts(live), (F.col("order_id") == F.col("o_id"))
                          & (F.abs(F.col("ts") - F.col("o_ts")) <= settings.ORDER_JOIN_BOUND), "left_semi")
               .select("id", F.lit(True).alias("ordered")))
    judged = mark_late(details.withColumn("ts_ms", seconds_to_ms(F.col("ts"))), "ts_ms").select("id", "late")
    outcome = (F.when(F.col("ordered").isNull(), "no_order").when(F.col("late").isNull(), "unknown_source_type")
               .when(F.col("late"), "late").otherwise("counted"))
    return (lines.join(ordered, "id", "left").join(judged, "id", "left")
            .groupBy(utc_day_ms(seconds_to_ms(F.col("ts"))).alias("day"), outcome.alias("outcome"))
            .agg(F.count("*").alias("lines"), F.sum("amount").cast("decimal(38,2)").alias("amount")))


def late_rows(page_recs: DataFrame, lexicon: DataFrame, signups: DataFrame, carts: DataFrame, details: DataFrame, pays: DataFrame,
              refunds: DataFrame, delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per summary and day: rows taken in, rows dropped as late, and how long their window had been closed.

    Each input is judged once and counted for every summary that reads it.
    """
    def judged(rows: DataFrame, *names: str, order: list[str] | None = None) -> DataFrame:
        timed = rows.withColumn("ts_ms", seconds_to_ms(F.col("ts")))
        marked = mark_late(timed, "ts_ms", delay_seconds=delay_seconds, order=order)
        return marked.withColumn("summary", F.explode(F.array(*[F.lit(n) for n in names])))

    pages = mark_late(page_recs, "ts", delay_seconds=delay_seconds)
    last, page_id = F.col("page")["last_page_id"], F.col("page")["page_id"]
    is_login = F.col("common")["uid"].isNotNull() & (last.isNull() | (last == "login"))
    views = pages.withColumn("summary", F.explode(F.array_compact(F.array(
        F.lit("traffic_window"), F.when(page_id.isin("home", "good_detail"), "page_visitors_window"), F.when(is_login, "login_window")))))
    tokens = search_tokens(searches(pages), lexicon).withColumn("summary", F.lit("keyword_window"))
    users = mark_late(signups, "event_ms", delay_seconds=delay_seconds).withColumn("summary", F.lit("register_window"))
    parts = [views, tokens, users, judged(carts, "cart_users_window"), judged(details, "sku_order_window", "province_order_window"),
             judged(pays, "paying_users_window", order=[*ARRIVAL, "order_detail_id"]), judged(refunds, "refund_window")]
    every = reduce(DataFrame.unionByName, [p.select("summary", "window_start_ms", "watermark_ms", "late") for p in parts])
    overdue = F.when(F.col("late"), F.col("watermark_ms") - F.col("window_start_ms") - settings.WINDOW_SECONDS * 1000)
    return (every.withColumn("overdue", overdue).groupBy("summary", utc_day_ms(F.col("window_start_ms")).alias("day"))
            .agg(F.count("*").alias("input_rows"), F.count_if("late").alias("late_rows"),
                 *[F.expr(f"percentile_disc({p}) within group (order by overdue)").cast("bigint").alias(name)
                   for p, name in ((0.5, "overdue_p50_ms"), (0.95, "overdue_p95_ms"))],
                 F.max("overdue").alias("overdue_max_ms")))


def _id_names(live: DataFrame, table: str, name: str) -> DataFrame:
    """``promotion_id, name`` of a catalogue table's rows as they stand at the end of input."""
    rows = of_tables(live, table).filter(d("id").isNotNull() & F.col("ts").isNotNull()).select(
        d("id").alias("promotion_id"), d(name).alias("name"), "ts", *ARRIVAL)
    return latest(rows, ["promotion_id"], ["ts", *ARRIVAL]).select("promotion_id", "name")


def promotion_results(live: DataFrame, details: DataFrame, pays: DataFrame) -> DataFrame:
    """Per coupon and discount activity: claims, orders, their amount, the discount given and the amount paid.

    Promotions that nobody used stay, and so do used ones that the catalogue
    lacks. A line with a coupon and an activity counts for both. Each source is
    summed by promotion before the sources meet.
    """
    claims = (entity(live, "coupon_use").filter(d("id").isNotNull()).groupBy(d("coupon_id").alias("promotion_id"))
              .agg(F.count_distinct(d("id")).alias("claims")))

    def results(kind: str, catalogue: DataFrame, discount: str) -> DataFrame:
        key = F.col(f"{kind}_id").alias("promotion_id")
        ordered = details.groupBy(key).agg(F.count_distinct("order_id").alias("orders"), F.sum("split_total_amount").alias("order_amount"),
                                           F.sum(discount).alias("discount"))
        paid = pays.groupBy(key).agg(F.sum("split_payment_amount").alias("paid_amount"))
        every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [catalogue, ordered, paid]).filter(F.col("promotion_id").isNotNull())
        return every.groupBy(F.lit(kind).alias("kind"), "promotion_id").agg(
            F.max("name").alias("name"), *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in ("claims", "orders")],
            *[F.coalesce(F.sum(n), F.lit(0)).cast("decimal(38,2)").alias(n) for n in ("order_amount", "discount", "paid_amount")])

    coupons = _id_names(live, "coupon_info", "coupon_name").unionByName(claims, allowMissingColumns=True)
    activities = _id_names(live, "activity_info", "activity_name").withColumn("claims", F.lit(0))
    return results("coupon", coupons, "split_coupon_amount").unionByName(results("activity", activities, "split_activity_amount"))


def refund_lead_times(refund_payments: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand and day of payment: refunds, and the seconds from request to payment.

    ``orders`` are those of :func:`order_lifecycle`, ``products`` the flat
    catalogue. Refunds whose request was never seen count, but have no lead time.
    """
    refund = ["id", "order_id", "sku_id"]
    paid = (refund_payments.filter(F.col("callback_time").isNotNull() & F.col("ts").isNotNull())
            .groupBy(*refund).agg(F.min("ts").alias("paid")))
    timed = (paid.join(orders.select("order_id", "refund_requested_ts"), "order_id", "left")
             .join(products.select("sku_id", F.col("tm_id").alias("trademark_id"), F.col("tm_name").alias("trademark_name")), "sku_id", "left")
             .withColumn("seconds", F.col("paid") - F.col("refund_requested_ts")))
    quantiles = [F.expr(f"percentile_disc({p}) within group (order by seconds)").cast("bigint").alias(name)
                 for p, name in ((0.5, "seconds_p50"), (0.95, "seconds_p95"))]
    return (timed.groupBy(utc_day_ms(seconds_to_ms(F.col("paid"))).alias("day"), "trademark_id")
            .agg(F.max("trademark_name").alias("trademark_name"), F.count("*").alias("refunds"), *quantiles, F.max("seconds").alias("seconds_max")))


def bought_together(details: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (``lift``).

    An order's products are gathered once and paired within the order, so the
    work follows the size of single orders; a product in a third of all orders
    makes no group of its own. Pairs are counted before they are shuffled.
    """
    items = details.filter(F.col("sku_id").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "sku_id")
    baskets = write_once(items.groupBy("order_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus")), "baskets")
    sold = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    first = baskets.select("skus", F.posexplode("skus").alias("place", "sku_a"))
    pairs = (first.select("sku_a", F.explode(F.slice("skus", F.col("place") + 2, F.size("skus"))).alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_both")))
    known = (pairs.join(sold.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
             .join(sold.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b"))
    lift = F.col("orders_both").cast("double") * F.lit(baskets.count()) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return known.select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def keyword_conversion(topic: DataFrame, lexicon: DataFrame, results: DataFrame) -> DataFrame:
    """Per keyword: visits that searched for it, and those that then put a product shown for it in the cart.

    ``results`` holds the products shown per device and time of a search. Of
    each product only its first showing and its last cart add in a visit matter.
    """
    order = F.struct("ts", *ARRIVAL).alias("at")
    pages = write_once(visit_pages(topic).select("mid", "visit", "ts", order, F.when(is_search(), F.col("page")["item"]).alias("keyword"),
                                                 element_maps(F.col("actions")).alias("actions")), "visit_pages")
    found = pages.filter(F.col("keyword").isNotNull()).select("mid", "visit", "ts", "at", "keyword")
    shown = (found.join(results.select("mid", "ts", F.explode(F.col("products").cast("array<string>")).alias("item")), ["mid", "ts"])
             .groupBy("mid", "visit", "keyword", "item").agg(F.min("at").alias("shown")))
    added = (pages.select("mid", "visit", "at", F.explode("actions").alias("e"))
             .filter((F.col("e")["action_id"] == "cart_add") & (F.col("e")["item_type"] == "sku_id"))
             .groupBy("mid", "visit", F.col("e")["item"].alias("item")).agg(F.max("at").alias("added")))
    bought = (shown.join(added, ["mid", "visit", "item"]).filter(F.col("added") >= F.col("shown"))
              .select("mid", "visit", "keyword", F.lit(1).alias("cart")).distinct())
    texts = found.select("mid", "visit", "keyword").distinct().join(bought, ["mid", "visit", "keyword"], "left")
    visits = search_tokens(texts, lexicon).groupBy("keyword", "mid", "visit").agg(F.coalesce(F.max("cart"), F.lit(0)).alias("cart"))
    return (visits.groupBy("keyword").agg(F.count("*").alias("search_visits"), F.sum("cart").cast("bigint").alias("cart_visits"))
            .withColumn("conversion", F.col("cart_visits") / F.col("search_visits")))


def day_close(details: DataFrame, topic: DataFrame, sku_windows: DataFrame, province_windows: DataFrame, traffic: DataFrame) -> DataFrame:
    """Five dashboard figures per day: as the live summaries have them, and as all rows give them, late ones included."""
    def per_day(rows: DataFrame, ms: Column | None, **figures: Column) -> DataFrame:
        day = window_date() if ms is None else F.when(ms.between(*CALENDAR_MS), utc_day_ms(ms))
        sums = rows.groupBy(day.alias("day")).agg(*[f.cast("decimal(38,2)").alias(n) for n, f in figures.items()]).filter(F.col("day").isNotNull())
        return sums.unpivot("day", list(figures), "figure", "value")

    views = first_copy(topic.filter(F.col("value").isNotNull()), ["value"])
    views = cs.page_records(cs.valid_records(views)).select("ts", "mid", session_start(F.col("page")).alias("opens"))
    final = per_day(details, seconds_to_ms(F.col("ts")), gmv=F.sum("split_total_amount"), orders=F.count_distinct("order_id")).unionByName(
        per_day(views, F.col("ts"), visitors=F.count_distinct("mid"), visits=F.count_if("opens"), page_views=F.count("*")))
    live = reduce(DataFrame.unionByName, [
        per_day(sku_windows, None, gmv=F.sum("order_amount")), per_day(province_windows, None, orders=F.sum("order_count")),
        per_day(traffic, None, visitors=F.sum("uv_ct"), visits=F.sum("sv_ct"), page_views=F.sum("pv_ct"))])
    # Every figure of each day that has any row.
    names = F.array(*[F.lit(n) for n in ("gmv", "orders", "visitors", "visits", "page_views")])
    every = final.select("day").distinct().withColumn("figure", F.explode(names))
    zero = F.lit(0).cast("decimal(38,2)")
    return (every.join(live.withColumnRenamed("value", "live"), ["day", "figure"], "left").join(final, ["day", "figure"], "left")
            .select("day", "figure", F.coalesce("live", zero).alias("live_value"), F.coalesce("value", zero).alias("final_value")))
