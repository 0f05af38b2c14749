"""Small made-up topic rows for unit tests."""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2026, 11, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def topic(spark, values, arrivals=None, partition=0):
    """Topic rows at offsets 0.. with one arrival per second unless given."""
    rows = []
    for i, v in enumerate(values):
        text = v if (v is None or isinstance(v, str)) else json.dumps(v)
        arrival = at(arrivals[i]) if arrivals is not None else at(i)
        rows.append((partition, i, arrival, text))
    return spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, arrived_at timestamp, value string")


def log(mid, ts_ms, is_new="0", page=None, start=None, err=None, displays=None, actions=None, uid=None, **common):
    rec = {"common": {"mid": mid, "is_new": is_new, **common}, "ts": ts_ms}
    if uid is not None:
        rec["common"]["uid"] = uid
    for k, v in (("page", page), ("start", start), ("err", err), ("displays", displays), ("actions", actions)):
        if v is not None:
            rec[k] = v
    return rec


def change(table, type_, data, ts, old=None, database="shop_oltp"):
    rec = {"database": database, "table": table, "type": type_, "ts": ts, "data": data}
    if old is not None:
        rec["old"] = old
    return rec


def ms(day: int, seconds: float = 0) -> int:
    """Epoch ms of 2026-11-<day> plus seconds."""
    base = dt.datetime(2026, 11, day, tzinfo=dt.timezone.utc)
    return int((base + dt.timedelta(seconds=seconds)).timestamp() * 1000)


def secs(day: int, seconds: float = 0) -> int:
    return ms(day, seconds) // 1000
