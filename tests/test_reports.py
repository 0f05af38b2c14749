"""Reports: hand-worked cases and the laws that tie them to the facts."""

from pyspark.sql import functions as F

from martflow import queries
from martflow.plans import reports
from tests.build import log, ms, topic


def page(mid, seconds, page_id, last=None, **more):
    return log(mid, seconds * 1000, page={"page_id": page_id, **({"last_page_id": last} if last else {}), **more})


def test_visits_of_a_device(spark):
    second = page("m", 90_000, "home")  # the next day
    rows = [page("m", 5, "b", "a", during_time=7), page("m", 10, "home"), page("m", 20, "search", "home", item_type="keyword", item="x"),
            second, second, page("n", 1, "home")]
    got = {(r.mid, r.visit): (r.entry_page, r.exit_page, r.page_views, r.searches, r.duration_ms)
           for r in reports.visit_table(topic(spark, rows)).collect()}
    assert got == {("m", 0): ("b", "b", 1, 0, 7), ("m", 1): ("home", "search", 2, 1, 0), ("m", 2): ("home", "home", 1, 0, 0),
                   ("n", 1): ("home", "home", 1, 0, 0)}


def test_retention(spark):
    day = 86_400_000
    logins = spark.createDataFrame([("a", day), ("a", day + 5), ("a", 3 * day), ("b", day)], "uid string, ts long")
    got = {(r.day_number, r.cohort_users, r.active_users, r.retention) for r in reports.user_retention(logins).collect()}
    assert got == {(0, 2, 2, 1.0), (2, 2, 1, 0.5)}


def test_every_order_line_has_one_outcome(spark, tables_dir):
    got = queries.sales_reconciliation(spark, tables_dir)
    lines = queries.extract_entity(spark, tables_dir).select("id").distinct().count()
    assert got.agg(F.sum("lines")).first()[0] == lines
    counted = got.filter("outcome = 'counted' and day = '2026-11-11'").first().amount
    assert counted == queries.gmv_total(spark, tables_dir, "20261111").first().gmv


def test_funnel_totals(spark, tables_dir):
    got = queries.product_funnel(spark, tables_dir).agg(F.sum("cart_adds"), F.sum("order_amount"), F.sum("paid_amount")).first()
    paid = queries.pay_detail(spark, tables_dir).agg(F.sum("split_payment_amount")).first()[0]
    ordered = queries.order_detail(spark, tables_dir).agg(F.sum("split_total_amount")).first()[0]
    assert tuple(got) == (queries.cart_add(spark, tables_dir).filter("sku_id is not null").count(), ordered, paid)


def test_catalogue_spans_meet(spark, tables_dir):
    spans = sorted((r.table_name, r.id, r.valid_from, r.valid_to) for r in queries.dimension_history(spark, tables_dir).collect())
    for one, following in zip(spans, spans[1:]):
        assert one[3] == (following[2] if one[:2] == following[:2] else None)


def test_rebuilt_dimensions_hold_all_synced_rows(spark, tables_dir):
    keys = lambda df: {(r.sink_table, r.id) for r in df.collect()}
    assert keys(queries.dim_sync(spark, tables_dir)) <= keys(queries.dimension_rebuild(spark, tables_dir))


def test_orders_have_one_row(spark, tables_dir):
    got = queries.order_lifecycle(spark, tables_dir)
    assert got.count() == got.select("order_id").distinct().count() > 0
    assert got.filter("seconds_to_pay <> paid_ts - created_ts").count() == 0


def test_late_rows_complete_the_traffic_summary(spark, tables_dir):
    got = queries.late_rows_by_summary(spark, tables_dir).collect()
    assert len({r.summary for r in got}) == 10
    counted = {r.day: r.n for r in queries.traffic_window(spark, tables_dir)
               .groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day")).agg(F.sum("pv_ct").alias("n")).collect()}
    assert {r.day: r.input_rows - r.late_rows for r in got if r.summary == "traffic_window" and r.input_rows > r.late_rows} == counted
    for r in got:
        assert (r.overdue_max_ms is None) == (r.late_rows == 0)
        assert not r.late_rows or 0 <= r.overdue_p50_ms <= r.overdue_p95_ms <= r.overdue_max_ms


def test_visits_of_times_that_no_date_can_hold(spark):
    """Made-up views, one of them dated far beyond the calendar: none is lost and later ones keep their numbers."""
    far = 10**17
    rows = [log("m", t, page={"page_id": p, **({"last_page_id": "x"} if last else {})})
            for t, p, last in ((ms(2), "a", False), (far, "b", False), (far + 1, "c", True), (ms(3), "d", False))]
    found = {r.visit: (r.entry_page, r.page_views) for r in reports.visit_table(topic(spark, rows)).collect()}
    assert found == {1: ("a", 1), 2: ("d", 1), 3: ("b", 2)}


def test_searches_that_end_in_the_cart(spark):
    """Made-up visits: one adds a product shown for its search, one adds it before the search, one adds another product."""
    def cart(item):
        return [{"action_id": "cart_add", "item_type": "sku_id", "item": item}]

    def search(mid, seconds, **more):
        return page(mid, seconds, "list", "home", item_type="keyword", item="phone") | more

    rows = [page("a", 1, "home"), search("a", 2), page("a", 3, "x", "y") | {"actions": cart("7")},
            page("b", 1, "home") | {"actions": cart("7")}, search("b", 2), page("c", 1, "home"), search("c", 2, actions=cart("8"))]
    results = spark.createDataFrame([(m, 2000, [7]) for m in "aabc"], "mid string, ts long, products array<long>")
    lexicon = spark.createDataFrame([("phone",)], "word string")
    got = reports.keyword_conversion(topic(spark, rows + rows), lexicon, results).collect()
    assert [tuple(r) for r in got] == [("phone", 3, 1, 1 / 3)]


def test_closed_days(spark, tables_dir, scratch_dir):
    got = {(str(r.day), r.figure): (r.live_value, r.final_value) for r in queries.day_close(spark, tables_dir, scratch_dir).collect()}
    # Other live figures can exceed the final ones: an order may span windows, and a record may arrive twice.
    assert len(got) % 5 == 0 and all(final >= live for (_, figure), (live, final) in got.items() if figure == "gmv")
    assert got["2026-11-11", "gmv"][0] == queries.gmv_total(spark, tables_dir, "20261111").first().gmv
    ordered = queries.order_detail(spark, tables_dir).agg(F.sum("split_total_amount")).first()[0]
    assert sum(final for (_, figure), (_, final) in got.items() if figure == "gmv") == ordered


def test_final_figures_count_late_rows_and_each_record_once(spark):
    """Made-up day: two lines of one order, and a page view that arrived twice."""
    lines = spark.createDataFrame([("1", 5, 10), ("1", 9, 20), ("2", 10**15, 1)], "order_id string, ts long, split_total_amount int")
    views = [page("m", 5, "home"), page("m", 5, "home"), page("m", 6, "x", "home"), page(None, 7, "home")]
    sales = spark.createDataFrame([("1970-01-01 00:00:05", 10, 2)], "stt string, order_amount int, order_count int")
    traffic = spark.createDataFrame([("1970-01-01 00:00:05", 1, 1, 3)], "stt string, uv_ct int, sv_ct int, pv_ct int")
    got = {(str(r.day), r.figure): (r.live_value, r.final_value)
           for r in reports.day_close(lines, topic(spark, views), sales, sales, traffic).collect()}
    assert got == {("1970-01-01", figure): values for figure, values in {
        "gmv": (10, 30), "orders": (2, 1), "visitors": (1, 1), "visits": (1, 2), "page_views": (3, 3)}.items()}
