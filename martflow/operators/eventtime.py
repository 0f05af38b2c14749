"""Event time: arrival-order watermarks, late rows and tumbling windows.

The watermark a row sees is the largest event time among rows of the same
input that arrived before it, minus the allowed disorder. A row whose window
has closed by then (window end <= watermark) is late and counts in no window.

The watermark is a running maximum in arrival order. Computing it with one
ordered window would put the whole input in one task, so it has two levels:
rows are ordered within short arrival spans, each its own partition, and a
small table with one maximum per span carries the running maximum across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow import settings
from martflow.functions.relational import arrival_order
from martflow.functions.timefmt import emission_ms, window_labels, window_start_ms


# Arrivals are ordered in spans of this many seconds. The table of spans grows with the
# time covered (three million rows a year), not with traffic.
SPAN_SECONDS = 10


def arrival_watermark(df: DataFrame, event_ms: str, delay_seconds: int = settings.WATERMARK_DELAY_SECONDS,
                      order: Sequence[str] | None = None, name: str = "watermark_ms") -> DataFrame:
    """Add ``name``: max ``event_ms`` of rows strictly earlier in ``order``, minus the delay.

    Null for the first row. ``order`` must be a total order that begins with
    the arrival time (default: arrival time, then topic partition and offset).
    """
    order = list(order or arrival_order())
    keyed = df.withColumn("_span", F.floor(F.unix_seconds(order[0]) / SPAN_SECONDS))
    within = Window.partitionBy("_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = keyed.groupBy("_span").agg(F.max(event_ms).alias("_max"))
    before = spans.select("_span", F.max("_max").over(earlier).alias("_before"))
    out = keyed.withColumn("_within", F.max(event_ms).over(within)).join(before, "_span", "left")
    best = F.greatest("_before", "_within")
    return out.withColumn(name, F.try_subtract(best, F.lit(delay_seconds * 1000))).drop("_span", "_within", "_before")


def mark_late(df: DataFrame, event_ms: str, window_seconds: int = settings.WINDOW_SECONDS,
              delay_seconds: int = settings.WATERMARK_DELAY_SECONDS,
              order: Sequence[str] | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``watermark_ms`` and ``late``."""
    wm = arrival_watermark(df, event_ms, delay_seconds, order)
    ws = window_start_ms(F.col(event_ms), window_seconds)
    end = F.try_add(ws, F.lit(window_seconds * 1000))
    return (wm.withColumn("window_start_ms", ws)
            .withColumn("late", F.coalesce(end <= F.col("watermark_ms"), F.lit(False))))


def tumble(df: DataFrame, event_ms: str, keys: Sequence[str], measures: Sequence,
           window_seconds: int = settings.WINDOW_SECONDS, zone: str = "UTC",
           stamp: bool = True) -> DataFrame:
    """Aggregate ``measures`` per tumbling window and ``keys``.

    Adds ``stt`` and ``edt`` (and the emission ``ts`` when ``stamp``). Windows
    without rows produce nothing. Aggregates run partially on every task
    before the shuffle.
    """
    if "window_start_ms" not in df.columns:
        df = df.withColumn("window_start_ms", window_start_ms(F.col(event_ms), window_seconds))
    agg = df.groupBy("window_start_ms", *keys).agg(*measures)
    stt, edt = window_labels(F.col("window_start_ms"), window_seconds, zone)
    out = agg.withColumn("stt", stt).withColumn("edt", edt)
    if stamp:
        out = out.withColumn("ts", emission_ms())
    return out


def stamp_windows(df: DataFrame, event_ms: str, window_seconds: int = settings.WINDOW_SECONDS,
                  zone: str = "UTC") -> DataFrame:
    """One row per window holding at least one row: ``stt``, ``edt`` and emission ``ts``."""
    ws = df.select(window_start_ms(F.col(event_ms), window_seconds).alias("window_start_ms")).distinct()
    stt, edt = window_labels(F.col("window_start_ms"), window_seconds, zone)
    return ws.select(stt.alias("stt"), edt.alias("edt"), emission_ms().alias("ts"))
