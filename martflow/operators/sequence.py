"""Per-key sequence flags: first of day, first ever, returning users,
session starts, and versioned amounts.

Flags that depend only on the first row of a group use a partial ``min``
aggregate and a join back on the row key, so hot keys (a kiosk device, a
heavy buyer) are reduced on every task instead of sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow import settings
from martflow.functions.relational import flag_first
from martflow.functions.timefmt import utc_day_ms


def session_start(page: Column) -> Column:
    """A page view opens a visit when it has no previous page (absent, null or '')."""
    return F.coalesce(page["last_page_id"], F.lit("")) == ""


def first_of_day(df: DataFrame, key: str, ts_ms: str, order: Sequence[str], row_key: Sequence[str],
                 flag: str = "first_of_day", extra_group: Sequence[str] = ()) -> DataFrame:
    """Flag the first row of each ``key`` (and ``extra_group``) per UTC day; null keys get 0."""
    with_day = df.withColumn("day", utc_day_ms(F.col(ts_ms)))
    return flag_first(with_day, [key, *extra_group, "day"], order, row_key, flag)


def first_ever(df: DataFrame, key: str, order: Sequence[str], row_key: Sequence[str],
               flag: str = "first_ever") -> DataFrame:
    """Flag the first row ever of each ``key``; null keys get 0."""
    return flag_first(df, [key], order, row_key, flag)


def returning_flags(logins: DataFrame, key: str, ts_ms: str, order: Sequence[str],
                    row_key: Sequence[str], gap_days: int = settings.RETURN_GAP_DAYS) -> DataFrame:
    """Add ``day``, ``first_of_day`` and ``is_back``.

    ``is_back`` is 1 on a day's first login when the previous login day of the
    key is ``gap_days`` or more calendar days earlier. The gap is taken over
    distinct (key, day) pairs, which are bounded by days per key however many
    logins a key has.
    """
    flagged = first_of_day(logins, key, ts_ms, order, row_key)
    days = flagged.filter(F.col(key).isNotNull()).select(key, "day").distinct()
    w = Window.partitionBy(key).orderBy("day")
    gaps = days.withColumn(
        "_back", F.coalesce((F.datediff("day", F.lag("day").over(w)) >= gap_days).cast("int"), F.lit(0)))
    out = flagged.join(gaps, [key, "day"], "left")
    return (out.withColumn("is_back", F.when(F.col("first_of_day") == 1, F.coalesce("_back", F.lit(0)))
                           .otherwise(0).cast("int"))
            .drop("_back"))


def versions(df: DataFrame, key: str, order: Sequence[str], amount: str) -> DataFrame:
    """Number the versions of each key from 1 and attach the previous amount.

    Versions of one entity are few, so a window per key is bounded.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("_prev", F.lag(amount).over(w)))


def retract_rows(versioned: DataFrame, key: str, amount: str) -> DataFrame:
    """For each later version: the previous amount negated, then the new amount."""
    current = versioned.select(key, "version", F.lit("current").alias("kind"), F.col(amount).alias("amount"))
    retract = (versioned.filter(F.col("version") > 1)
               .select(key, "version", F.lit("retract").alias("kind"), (-F.col("_prev")).alias("amount")))
    return current.unionByName(retract)


def delta_rows(versioned: DataFrame, key: str, amount: str) -> DataFrame:
    """Each version's change from the previous one; missing or null counts as 0."""
    delta = F.coalesce(F.col(amount), F.lit(0)) - F.coalesce(F.col("_prev"), F.lit(0))
    return versioned.select(key, "version", delta.alias("delta"))
