"""Rule state, pruning and rule-driven routing, on made-up rules and changes."""

import json

from martflow.operators import routing
from martflow.sources import changes as ch
from martflow.sources import keyed_log
from martflow.sources import rules as rl
from tests.build import at, change, topic


# Rules and changes in this module are made up for the tests.
def rule(source_table, source_type, sink_table, sink_type, columns, extend=None, pk="id"):
    return {"source_table": source_table, "source_type": source_type, "sink_table": sink_table,
            "sink_type": sink_type, "sink_columns": columns, "sink_pk": pk, "sink_extend": extend}


def rule_events(spark, events):
    """events: (event seconds, op, before, after)."""
    rows = [(i, at(t), json.dumps({"before": b, "after": a, "op": op, "ts_ms": int(at(t).timestamp() * 1000)}))
            for i, (t, op, b, a) in enumerate(events)]
    df = spark.createDataFrame(rows, "event_pos bigint, event_time timestamp, value string")
    return rl.read_rule_changes(df)


def test_prune_keeps_listed_columns(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([({"a": "97", "b": "98", "c": "99"}, "a,c")], "data map<string,string>, cols string")
    out = df.select(routing.prune(F.col("data"), F.col("cols"), F.lit("insert")).alias("m")).collect()[0].m
    assert out == {"a": "97", "c": "99", "op_type": "insert"}


COUPON_ORDER = rule("coupon_use", "update", "coupon_order", "dwd", "id,coupon_status",
                    json.dumps({"data": {"coupon_status": "1402"}, "old": {"coupon_status": "1401"}}))
COUPON_PAY = rule("coupon_use", "update", "coupon_pay", "dwd", "id,coupon_status",
                  json.dumps({"data": {"coupon_status": "1403"}, "old": {"coupon_status": "1402"}}))


def test_conditions_pick_transitions(spark):
    rules = rule_events(spark, [(0, "r", None, COUPON_ORDER), (0, "r", None, COUPON_PAY)])
    changes = topic(spark, [
        change("coupon_use", "update", {"id": 1, "coupon_status": "1402"}, 10, old={"coupon_status": "1401"}),
        change("coupon_use", "update", {"id": 2, "coupon_status": "1403"}, 10, old={"coupon_status": "1402"}),
        change("coupon_use", "update", {"id": 3, "coupon_status": "1403"}, 10, old={"coupon_status": "1401"}),
    ], arrivals=[5, 6, 7])
    live = ch.live_changes(ch.read_change_feed(changes))
    out = routing.route_facts(live, rl.rule_intervals(rules)).collect()
    assert sorted((r.fields["id"], r.sink_table) for r in out) == [("1", "coupon_order"), ("2", "coupon_pay")]


def test_rule_changes_apply_from_arrival(spark):
    favor = rule("favor_info", "insert", "favor", "dwd", "id,user_id")
    favor2 = rule("favor_info", "insert", "favor", "dwd", "id,sku_id")
    rules = rule_events(spark, [(0, "r", None, favor), (100, "d", favor, None), (200, "c", None, favor2)])
    rows = [change("favor_info", "insert", {"id": i, "user_id": 7, "sku_id": 9}, 10) for i in range(4)]
    live = ch.live_changes(ch.read_change_feed(topic(spark, rows, arrivals=[50, 150, 250, 99.999])))
    out = {r.fields["id"]: r.fields for r in routing.route_facts(live, rl.rule_intervals(rules)).collect()}
    assert out == {"0": {"id": "0", "user_id": "7"}, "3": {"id": "3", "user_id": "7"},
                   "2": {"id": "2", "sku_id": "9"}}


def test_current_rules_and_replays(spark):
    a = rule("t", "ALL", "dim_t", "dim", "id,name")
    b = rule("t", "ALL", "dim_t", "dim", "id,name,x", pk=None)
    rules = rule_events(spark, [(0, "r", None, a), (10, "u", a, b), (10, "u", a, b), (5, "r", None, rule("u", "ALL", "dim_u", "dim", "id"))])
    cur = {r.sink_table: r for r in rl.current_rules(rules).collect()}
    assert set(cur) == {"dim_t", "dim_u"} and cur["dim_t"].sink_columns == "id,name,x"
    tables = {r.sink_table: r for r in routing.dimension_tables(rules).collect()}
    assert tables["dim_t"].primary_key == "id" and tables["dim_t"].columns == ["id", "name", "x"]


def test_dimension_rows_after_recreation(spark):
    a = rule("t", "ALL", "dim_t", "dim", "id,name")
    b = rule("t", "ALL", "dim_t", "dim", "id,name,x")
    rules = rule_events(spark, [(0, "r", None, a), (100, "u", a, b)])
    changes = topic(spark, [change("t", "insert", {"id": 1, "name": "one"}, 10),
                            change("t", "insert", {"id": 2, "name": "two"}, 20),
                            change("t", "update", {"id": 2, "name": "deux", "x": "1"}, 120)],
                    arrivals=[10, 20, 120])
    live = ch.live_changes(ch.read_change_feed(changes))
    routed = routing.route_dimensions(live, rl.rule_intervals(rules))
    upserted = {r.id: r.fields for r in routing.upsert_rows(routed).collect()}
    assert upserted == {"1": {"id": "1", "name": "one"}, "2": {"id": "2", "name": "deux", "x": "1"}}
    final = {r.id: r.fields for r in routing.dimension_contents(routed, rules).collect()}
    assert final == {"2": {"id": "2", "name": "deux", "x": "1"}}


def test_keyed_log_latest_value_wins(spark):
    # Key 1: x, delete, y. Key 2: z, delete.
    changes = topic(spark, [change("cart_info", "insert", {"id": 1, "v": "x"}, 1),
                            change("cart_info", "delete", {"id": 1, "v": "x"}, 2),
                            change("cart_info", "insert", {"id": 1, "v": "y"}, 3),
                            change("cart_info", "insert", {"id": 2, "v": "z"}, 1),
                            change("cart_info", "delete", {"id": 2, "v": "z"}, 2)])
    current = keyed_log.current_rows(ch.read_change_feed(changes)).collect()
    assert [(r.id, r.data["v"]) for r in current] == [("1", "y")]
    recs = keyed_log.keyed_records(changes, "cart_info")
    back = keyed_log.read_keyed_log(recs).collect()
    assert [(json.loads(r.record_key), json.loads(r.record_value)["v"]) for r in back] == [({"id": 1}, "y")]
