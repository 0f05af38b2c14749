"""Daily load of the dimension tables: a day's changes are merged in, and only rows that changed are written.

The store is a log with one folder per day. A row stands there when the day
inserted it or changed its fields; when a day only repeated what was stored, a
row without fields notes how recent the stored one is, so that a late older
change cannot replace it. A day reads nothing of its own earlier attempt, so a
load that was cut short is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.relational import arrival_order

KEY = ["sink_table", "id"]
_RECENT = "recent struct<ts: bigint, arrived_at: timestamp, topic_partition: int, topic_offset: bigint>"
_ROWS = f"sink_table string, id string, fields map<string,string>, {_RECENT}, day date"
_REPORT = "sink_table string, input_rows bigint, inserted bigint, changed bigint, unchanged bigint, day date"


def _values(fields: Column) -> Column:
    """A comparable form of a text map in which a missing key equals a null value."""
    return F.array_sort(F.map_entries(F.map_filter(fields, lambda k, v: v.isNotNull())))


def _rows(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_ROWS).parquet(f"{store}/rows")


def _standing(log: DataFrame) -> DataFrame:
    """Of each key the fields as they stand and how recent they are."""
    return log.groupBy(*KEY).agg(F.max_by("fields", F.when(F.col("fields").isNotNull(), F.col("recent"))).alias("fields"),
                                 F.max("recent").alias("recent"))


def load_day(routed: DataFrame, day: dt.date, store: str, first: bool = False) -> None:
    """Merge one day's routed dimension rows (``operators.routing.route_dimensions``) into ``store``.

    Days are loaded in order; ``first`` says that none was before. Rows without an id are left out.
    """
    spark = routed.sparkSession
    order = ["ts", *arrival_order()]
    rows = (routed.withColumn("id", F.col("fields")["id"]).filter(F.col("id").isNotNull())
            .select(*KEY, F.struct(*order).alias("recent"), F.map_filter("fields", lambda k, v: k != "op_type").alias("fields"))
            .withColumn("n", F.lit(1)))
    counted = rows.groupBy(*KEY).agg(F.sum("n").alias("n"), F.max_by(F.struct("fields", "recent"), "recent").alias("new"))
    before = spark.createDataFrame([], _ROWS) if first else _rows(spark, store).filter(F.col("day") < F.lit(day))
    old = _standing(before.join(counted.select(*KEY), KEY, "left_semi")).select(*KEY, F.struct("fields", "recent").alias("old"))
    newer = F.col("old").isNull() | (F.col("new.recent") > F.col("old.recent"))
    same = _values(F.col("new.fields")).eqNullSafe(_values(F.col("old.fields")))
    outcome = F.when(F.col("old").isNull(), "inserted").when(newer & ~same, "changed").otherwise("unchanged")
    judged = counted.join(old, KEY, "left").withColumns({"outcome": outcome, "newer": newer})
    written = judged.filter("newer").select(*KEY, F.when(F.col("outcome") != "unchanged", F.col("new.fields")).alias("fields"), "new.recent")
    written.write.mode("overwrite").parquet(f"{store}/rows/day={day}")
    (judged.groupBy("sink_table").agg(F.sum("n").alias("input_rows"), *[F.count_if(F.col("outcome") == o).alias(o)
                                                                        for o in ("inserted", "changed", "unchanged")])
     .write.mode("overwrite").parquet(f"{store}/report/day={day}"))


def load_days(routed: DataFrame, store: str) -> None:
    """Load every day that ``routed`` has, by the UTC date of arrival, in order."""
    spark = routed.sparkSession
    dated = routed.withColumn("day", F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int")))
    dated.write.mode("overwrite").partitionBy("day").parquet(f"{store}/input")
    batches = spark.read.schema(dated.schema).parquet(f"{store}/input")
    days = [row.day for row in batches.select("day").distinct().orderBy("day").collect()]
    for at, each in enumerate(days):
        load_day(batches.filter(F.col("day") == F.lit(each)), each, store, first=at == 0)


def dimension_rows(spark: SparkSession, store: str) -> DataFrame:
    """``sink_table, id, fields`` of every dimension table as it stands."""
    return _standing(_rows(spark, store)).select(*KEY, "fields")


def load_report(spark: SparkSession, store: str) -> DataFrame:
    """Per day and table: rows taken in, and distinct ids inserted, changed and unchanged."""
    return spark.read.schema(_REPORT).parquet(f"{store}/report").select("day", "sink_table", "input_rows", "inserted", "changed", "unchanged")
