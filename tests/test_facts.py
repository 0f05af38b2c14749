"""Change-feed cleaning and the trade detail facts, on made-up changes."""

from martflow.plans import facts
from martflow.sources import changes as ch
from tests.build import change, topic

# Dictionary rows and changes below are made up for the tests.
DIC = [("2401", "user search", "24"), ("1101", "wallet", "11"), ("1301", "quality", "13"),
       ("1501", "refund only", "15")]


def dic(spark):
    return spark.createDataFrame(DIC, "dic_code string, dic_name string, parent_code string")


def live(spark, changes):
    return ch.live_changes(ch.read_change_feed(topic(spark, changes)))


def test_clean_changes(spark):
    t = topic(spark, [change("sku_info", "bootstrap-insert", {"id": 1}, 10),
                      change("cart_info", "delete", {"id": 2}, 10),
                      change("cart_info", "insert", {}, 10),
                      change("cart_info", "insert", {"id": 3}, 10, database="shop_audit"),
                      change("bootstrap-keep", "update", {"name": "bootstrap-x"}, 10),
                      {"database": "shop_oltp", "type": "insert", "ts": 1, "data": {"id": 4}}])
    out = ch.clean_changes(ch.read_change_feed(t)).orderBy("topic_offset").collect()
    assert [(r.table_name, r.type) for r in out] == [("sku_info", "insert"), ("bootstrap-keep", "update")]
    assert out[1].data["name"] == "bootstrap-x"


def test_cart_add_quantities(spark):
    feed = ch.read_change_feed(topic(spark, [
        change("cart_info", "insert", {"id": 1, "user_id": 7, "sku_num": 2, "source_type": "2401"}, 10),
        change("cart_info", "update", {"id": 1, "sku_num": 6, "source_type": "2401"}, 11, old={"sku_num": 2}),
        change("cart_info", "update", {"id": 1, "sku_num": 5, "source_type": "2401"}, 12, old={"sku_num": 6}),
        change("cart_info", "update", {"id": 1, "sku_num": 5, "cart_price": 3}, 13, old={"cart_price": 2}),
        change("cart_info", "insert", {"id": 2, "sku_num": 1, "source_type": "2499"}, 14),
    ]))
    out = facts.cart_add(feed, dic(spark)).orderBy("topic_offset").collect()
    assert [r.sku_num for r in out] == [2, 4, 1]
    assert [r.source_type_name for r in out] == ["user search", "user search", None]


def test_order_line_amounts(spark):
    lv = live(spark, [
        change("order_info", "insert", {"id": 100, "user_id": 7, "province_id": 3}, 1000),
        change("order_detail", "insert", {"id": 1, "order_id": 100, "sku_id": 5, "sku_num": 2, "order_price": 9.99,
                                          "split_total_amount": 19.98, "source_type": "2401",
                                          "create_time": "2026-11-02 10:00:00"}, 1002),
        change("order_detail", "insert", {"id": 2, "order_id": 100, "sku_num": 1, "order_price": 1,
                                          "source_type": "2499"}, 1002),
        change("order_detail", "insert", {"id": 3, "order_id": 100, "sku_num": 1, "order_price": 1,
                                          "source_type": "2401"}, 1010),
    ])
    out = facts.order_detail(lv, dic(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.id, r.user_id, r.province_id, r.date_id) == ("1", "7", "3", "2026-11-02")
    assert float(r.split_original_amount) == 19.98
    assert r.activity_id is None and r.coupon_id is None and r.source_type_name == "user search"


def test_cancel_bound(spark):
    lv = live(spark, [
        change("order_info", "insert", {"id": 100, "user_id": 7, "province_id": 3}, 1000),
        change("order_detail", "insert", {"id": 1, "order_id": 100, "sku_num": 1, "order_price": 1,
                                          "source_type": "2401"}, 1000),
        change("order_detail", "insert", {"id": 2, "order_id": 100, "sku_num": 1, "order_price": 1,
                                          "source_type": "2401"}, 1000),
        change("order_info", "insert", {"id": 200, "user_id": 8, "province_id": 3}, 1000),
        change("order_detail", "insert", {"id": 3, "order_id": 200, "sku_num": 1, "order_price": 1,
                                          "source_type": "2401"}, 1000),
        change("order_info", "update", {"id": 100, "order_status": "1003", "user_id": 7, "province_id": 3,
                                        "operate_time": "2026-11-02 01:00:00"}, 2800, old={"order_status": "1001"}),
        change("order_info", "update", {"id": 200, "order_status": "1003", "user_id": 8, "province_id": 3},
               2811, old={"order_status": "1001"}),
    ])
    out = facts.cancel_detail(facts.order_detail(lv, dic(spark)), lv).collect()
    assert sorted(r.id for r in out) == ["1", "2"]
    assert {r.cancel_time for r in out} == {"2026-11-02 01:00:00"}


def test_status_needs_a_previous_value(spark):
    lv = live(spark, [
        change("payment_info", "update", {"id": 1, "callback_time": "2026-11-02 00:00:00"}, 10,
               old={"callback_time": None}),
    ])
    upd = ch.entity(lv, "payment_info", raw_types=("update",))
    from pyspark.sql import functions as F

    assert upd.filter(F.map_contains_key("old", "callback_time")).count() == 1
    assert upd.filter(ch.o("callback_time").isNotNull()).count() == 0


def test_lookups(spark):
    lv = live(spark, [
        change("order_refund_info", "insert", {"id": 1, "refund_reason_type": "1301"}, 10),
        change("order_refund_info", "insert", {"id": 2, "refund_reason_type": "1308"}, 10),
        change("order_refund_info", "insert", {"id": 3}, 10),
    ])
    rows = ch.entity(lv, "order_refund_info").select(ch.d("id").alias("id"),
                                                     ch.d("refund_reason_type").alias("code"))
    inner = facts.lookup_name(rows, dic(spark), "code", "name", "inner").collect()
    left = facts.lookup_name(rows, dic(spark), "code", "name", "left").orderBy("id").collect()
    assert [(r.id, r.name) for r in inner] == [("1", "quality")]
    assert [(r.id, r.name) for r in left] == [("1", "quality"), ("2", None), ("3", None)]
