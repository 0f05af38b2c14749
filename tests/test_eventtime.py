"""Watermarks, late rows and tumbling windows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from martflow.operators.eventtime import arrival_watermark, mark_late, tumble

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def frame(spark, rows):
    """rows: (arrival seconds, partition, offset, event ms)."""
    data = [(T0 + dt.timedelta(seconds=a), p, o, e) for a, p, o, e in rows]
    return spark.createDataFrame(data, "arrived_at timestamp, topic_partition int, topic_offset bigint, ev long")


def brute_force(rows, delay_ms=3000):
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    out, best = {}, None
    for a, p, o, e in ordered:
        out[(p, o)] = None if best is None else best - delay_ms
        best = e if best is None else max(best, e)
    return out


def check(spark, rows):
    got = {(r.topic_partition, r.topic_offset): r.watermark_ms
           for r in arrival_watermark(frame(spark, rows), "ev").collect()}
    assert got == brute_force(rows)


def test_watermark_matches_running_max(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        p = rnd.randrange(3)
        rows.append((rnd.uniform(0, 300), p, i, int(rnd.uniform(0, 300_000)) + rnd.choice([0, 0, -20_000])))
    check(spark, rows)


def test_watermark_with_one_hot_arrival_instant(spark):
    # A third of the rows share one arrival instant; their order by position still counts.
    rnd = random.Random(9)
    rows = [(10.0, 0, i, rnd.randrange(100_000)) for i in range(300)]
    rows += [(rnd.uniform(0, 30), 1, i, rnd.randrange(100_000)) for i in range(600)]
    check(spark, rows)


def test_first_row_has_no_watermark(spark):
    got = arrival_watermark(frame(spark, [(0, 0, 0, 5000)]), "ev").collect()
    assert got[0].watermark_ms is None


def test_late_rows(spark):
    # Event seconds 1 and 20 arrive first; then 2 (window [0,5) closed: 20-3 >= 5) and 18 (on time).
    rows = [(0, 0, 0, 1000), (1, 0, 1, 20000), (2, 0, 2, 2000), (3, 0, 3, 18000)]
    marked = {r.topic_offset: r.late for r in mark_late(frame(spark, rows), "ev").collect()}
    assert marked == {0: False, 1: False, 2: True, 3: False}


def test_windows_are_half_open(spark):
    rows = [(0, 0, 0, 0), (1, 0, 1, 4999), (2, 0, 2, 5000)]
    out = tumble(frame(spark, rows), "ev", [], [F.count(F.lit(1)).alias("n")]).orderBy("stt").collect()
    assert [(r.stt, r.edt, r.n) for r in out] == [
        ("1970-01-01 00:00:00", "1970-01-01 00:00:05", 2), ("1970-01-01 00:00:05", "1970-01-01 00:00:10", 1)]
