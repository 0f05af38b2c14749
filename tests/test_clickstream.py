"""Record validation, is_new correction and the five-way split."""

from pyspark.sql import functions as F

from martflow.functions.json_text import record_json
from martflow.operators import clickstream as cs
from martflow.sources.changes import read_change_feed
from tests.build import log, ms, topic


def statuses(spark, values):
    t = topic(spark, values)
    return [r.status for r in cs.classify(t).orderBy("topic_offset").collect()]


def test_reject_reasons(spark):
    # Broken and odd records made up for the test.
    values = [
        None, "", "   ", "{bad", "[1]", "null", '"text"', '﻿{"common":{},"ts":1}',
        '{"common":{},"ts":1} trailing', '{"common":{},"ts":1}{"x":2}', "{'common':{},'ts':1}",
        '{"a":1}', '{"common":"x","ts":1}', '{"common":{},"ts":1.5}', '{"common":{},"ts":"1"}',
        '  {"common":{},"ts":1}\n', '{"common":{"mid":"m"},"ts":1,"page":{"page_id":"home"}}',
    ]
    assert statuses(spark, values) == [
        "null", "not_json", "not_json", "not_json", "not_object", "not_object", "not_object", "not_json",
        "not_json", "not_json", "not_json", "missing_field", "missing_field", "missing_field",
        "missing_field", "valid", "valid"]


def test_first_day_keeps_new_flag(spark):
    t = topic(spark, [log("m1", ms(2, 10), "1", page={"page_id": "home"}),
                      log("m1", ms(2, 20), "1", page={"page_id": "home"}),
                      log("m1", ms(3, 10), "1", page={"page_id": "home"})])
    fixed = cs.fix_new_visitor(cs.valid_records(t)).orderBy("topic_offset")
    assert [r.is_new for r in fixed.collect()] == ["1", "1", "0"]


def test_old_device_never_new(spark):
    t = topic(spark, [log("m1", ms(2, 10), "0", page={"page_id": "home"}),
                      log("m1", ms(2, 20), "1", page={"page_id": "home"})])
    fixed = cs.fix_new_visitor(cs.valid_records(t)).orderBy("topic_offset")
    assert [r.is_new for r in fixed.collect()] == ["0", "0"]


def test_anchor_follows_event_time_not_arrival(spark):
    # The day-3 record arrives first, but the day-2 record is the device's first by time.
    t = topic(spark, [log("m1", ms(3, 10), "1", page={"page_id": "home"}),
                      log("m1", ms(2, 10), "1", page={"page_id": "home"})])
    fixed = cs.fix_new_visitor(cs.valid_records(t)).orderBy("topic_offset")
    assert [r.is_new for r in fixed.collect()] == ["0", "1"]


def test_start_with_error_is_only_a_start(spark):
    t = topic(spark, [log("m1", ms(2), start={"entry": "icon"}, err={"error_code": 1, "msg": "x"})])
    recs = cs.visitor_records(t)
    assert cs.starts(recs).count() == 1
    assert cs.errors(recs).count() == 0
    assert cs.pages(recs).count() == 0


def test_page_record_feeds_four_outputs(spark):
    rec = log("m1", ms(2), page={"page_id": "good_detail", "item": "9"},
              displays=[{"item": "7", "order": 1}, {"item": "8", "order": 2}, "not an object"],
              actions=[{"action_id": "cart_add", "ts": ms(2, 1)}], err={"error_code": 5})
    recs = cs.visitor_records(topic(spark, [rec]))
    disp = cs.displays(recs).orderBy("display_index").collect()
    assert [r.display_index for r in disp] == [1, 2]
    # The page item replaces the element's item; the record ts is added to displays only.
    assert disp[0].fields["item"] == "9" and disp[0].fields["order"] == "1"
    assert disp[0].fields["ts"] == str(ms(2)) and disp[0].fields["mid"] == "m1"
    act = cs.actions(recs).collect()
    assert len(act) == 1 and act[0].fields["ts"] == str(ms(2, 1)) and act[0].fields["page_id"] == "good_detail"
    assert cs.errors(recs).count() == 1
    assert cs.pages(recs).count() == 1


def test_split_counts_agree_with_outputs(spark, tables_dir):
    from martflow.sources.topics import read_table

    t = read_table(spark, tables_dir, "app_log")
    counts = {r.output: r.rows for r in cs.split_counts(t).collect()}
    recs = cs.visitor_records(t)
    assert counts["start"] == cs.starts(recs).count()
    assert counts["display"] == cs.displays(recs).count()
    assert counts["action"] == cs.actions(recs).count()
    assert counts["error"] == cs.errors(recs).count()
    assert counts["page"] == cs.pages(recs).count()
    valid_non_start = recs.filter(F.col("start").isNull()).count()
    assert counts["start"] + counts["rejected"] + valid_non_start == t.count()


def test_common_values_are_text(spark):
    rec = {"common": {"mid": "m1", "ar": 18, "price": 1.5, "nested": {"a": [1, 2]}, "gone": None},
           "ts": ms(2), "page": {"page_id": "home", "during_time": 2336}}
    page = cs.pages(cs.visitor_records(topic(spark, [rec]))).collect()[0]
    assert page.common["ar"] == "18" and page.common["price"] == "1.5"
    assert page.common["nested"] == '{"a":[1,2]}' and page.common["gone"] is None
    assert page.page["during_time"] == "2336"


def test_numbers_keep_the_text_they_were_written_with(spark):
    """Made-up records with numbers that a double cannot hold or would write otherwise."""
    number = '"n": 12345678901234567.89, "z": 1.50, "e": 1e2, "w": 7, "s": "1.50 2.5", "o": {"a": 1.5}'
    page = f'{{"common": {{"mid": "m", {number}}}, "page": {{{number}}}, "displays": [{{{number}}}, 1.0], "err": {{{number}}}, "ts": 5}}'
    start = f'{{"common": {{"mid": "m"}}, "start": {{{number}}}, "ts": 6}}'
    records = cs.visitor_records(topic(spark, [page, start, '{"common": {"a": 01.5}, "page": {}, "ts": 5}']))
    written = {"n": "12345678901234567.89", "z": "1.50", "e": "1e2", "w": "7", "s": "1.50 2.5"}
    (view,), (begin,), (shown,), (error,) = [f(records).collect() for f in (cs.pages, cs.starts, cs.displays, cs.errors)]
    for found in (view.common, view.page, begin.start, shown.fields, error.err):
        assert {k: found[k] for k in written} == written
    assert view.page["o"] == '{"a":1.5}' and view.ts == 5
    changes = read_change_feed(topic(spark, [f'{{"database": "d", "table": "t", "type": "update", "ts": 1.5, "data": {{{number}}}, "old": {{"z": null}}}}']))
    (change,) = changes.collect()
    assert {k: change.data[k] for k in written} == written and change.old == {"z": None} and change.ts is None


def test_split_reads_a_record_once_for_all_outputs(spark):
    # Records made up for the test.
    record = ('{"common":{"mid":"m1","is_new":"1"},"page":{"page_id":"home"},"err":{"code":1},"ts":1000,'
              '"displays":[{"item":"7","ts":"x"},5,{"item":"8"}],"actions":[{"action_id":"a","mid":"other"}]}')
    start = '{"common":{"mid":"m1","is_new":"1"},"start":{"entry":"icon"},"ts":2000,"displays":[{"item":"9"}]}'
    topic = spark.sql("SELECT 0 AS topic_partition, 1L AS topic_offset, timestamp'2026-11-11 00:00:00' AS arrived_at, ? AS value "
                      "UNION ALL SELECT 0, 2L, timestamp'2026-11-11 00:00:01', ?", args=[record, start])
    records = cs.visitor_records(topic)
    split = cs.split_rows(records)
    assert split._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
    found = sorted((r.output, r.element or 0, r.value) for r in split.collect())
    outputs = {"start": cs.starts, "display": cs.displays, "action": cs.actions, "error": cs.errors, "page": cs.pages}
    expected = [(name, r.asDict().get(f"{name}_index") or 0, r.value) for name, rows in outputs.items()
                for r in rows(records).select("*", record_json(*rows(records).columns).alias("value")).collect()]
    assert found == sorted(expected) and len(found) == 6
