"""First-of-day, first-ever, returning users, session starts and versioned amounts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.operators.sequence import (delta_rows, first_ever, first_of_day, retract_rows,
                                         returning_flags, session_start, versions)

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def rows(spark, data):
    """data: (key, day offset, seconds, offset)."""
    out = [("u", int((T0 + dt.timedelta(days=d, seconds=s)).timestamp() * 1000), T0 + dt.timedelta(days=d, seconds=s), 0, o)
           for d, s, o in data]
    return spark.createDataFrame(out, "k string, ts long, arrived_at timestamp, topic_partition int, topic_offset long")


ORDER = ["ts", "arrived_at", "topic_partition", "topic_offset"]
KEY = ["topic_partition", "topic_offset"]


def test_first_of_day_and_first_ever(spark):
    df = rows(spark, [(0, 10, 0), (0, 20, 1), (1, 5, 2)])
    fod = first_of_day(df, "k", "ts", ORDER, KEY).orderBy("topic_offset")
    assert [r.first_of_day for r in fod.collect()] == [1, 0, 1]
    fe = first_ever(df, "k", ORDER, KEY).orderBy("topic_offset")
    assert [r.first_ever for r in fe.collect()] == [1, 0, 0]


def test_null_key_is_never_first(spark):
    df = rows(spark, [(0, 10, 0)]).withColumn("k", F.lit(None).cast("string"))
    assert first_of_day(df, "k", "ts", ORDER, KEY).collect()[0].first_of_day == 0


def test_return_needs_eight_days(spark):
    # Logins on 1, 8 and 16 January.
    df = rows(spark, [(0, 0, 0), (7, 0, 1), (15, 0, 2), (15, 60, 3)])
    out = returning_flags(df, "k", "ts", ORDER, KEY).orderBy("topic_offset").collect()
    assert [(r.first_of_day, r.is_back) for r in out] == [(1, 0), (1, 0), (1, 1), (0, 0)]


def test_session_start(spark):
    df = spark.createDataFrame([({"page_id": "a"},), ({"last_page_id": ""},), ({"last_page_id": "login"},),
                                ({"last_page_id": "home"},), ({"last_page_id": " "},)], "page map<string,string>")
    assert [r[0] for r in df.select(session_start(F.col("page"))).collect()] == [True, True, False, False, False]


def test_retract_and_delta_versions(spark):
    df = spark.createDataFrame([("c", 1, Decimal("100")), ("c", 2, Decimal("100")), ("c", 3, Decimal("120"))],
                               "cart_id string, ts long, amount decimal(38,2)")
    v = versions(df, "cart_id", ["ts"], "amount")
    retract = retract_rows(v, "cart_id", "amount").orderBy("version", F.col("kind").desc()).collect()
    assert [(r.version, r.kind, r.amount) for r in retract] == [
        (1, "current", 100), (2, "retract", -100), (2, "current", 100), (3, "retract", -100), (3, "current", 120)]
    assert sum(r.amount for r in retract) == 120
    delta = delta_rows(v, "cart_id", "amount").orderBy("version").collect()
    assert [r.delta for r in delta] == [100, 0, 20]
