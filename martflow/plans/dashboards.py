"""Daily dashboard figures over the summary tables.

Each takes a ``yyyyMMdd`` day (UTC; default today) and keeps the summary
rows whose window starts on that day; with summaries stored partitioned by
window date that filter prunes to one partition. Groups are by name, so ids
sharing a name merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.timefmt import parse_day


def _zero():
    return F.lit(0).cast("decimal(38,2)")


def on_day(summary: DataFrame, day: str | None) -> DataFrame:
    """Rows whose window start (``stt``) falls on ``day``."""
    the_day = parse_day(day)
    return summary.filter(F.to_date(F.substring("stt", 1, 10)) == F.lit(the_day))


def gmv_total(sku_windows: DataFrame, day: str | None = None) -> DataFrame:
    rows = on_day(sku_windows, day)
    return rows.agg(F.coalesce(F.sum("order_amount"), _zero()).cast("decimal(38,2)").alias("gmv"))


def gmv_by_spu(sku_windows: DataFrame, day: str | None = None) -> DataFrame:
    return (on_day(sku_windows, day).groupBy("spu_name")
            .agg(F.sum("order_amount").cast("decimal(38,2)").alias("amount")))


def gmv_by_trademark(sku_windows: DataFrame, day: str | None = None) -> DataFrame:
    return (on_day(sku_windows, day).groupBy("trademark_name")
            .agg(F.sum("order_amount").cast("decimal(38,2)").alias("amount")))


def province_sales(province_windows: DataFrame, day: str | None = None) -> DataFrame:
    return (on_day(province_windows, day).groupBy("province_name")
            .agg(F.sum("order_amount").cast("decimal(38,2)").alias("order_amount"),
                 F.sum("order_count").cast("bigint").alias("order_count")))


def chart_payload(by_trademark: DataFrame) -> DataFrame:
    """The brand sales as one chart document: ``{status: 0, msg: "", data: [{name, value}]}``.

    The document lists one entry per brand, a set bounded by the catalogue.
    """
    items = F.collect_list(F.struct(F.col("trademark_name").alias("name"), F.col("amount").alias("value")))
    doc = F.struct(F.lit(0).alias("status"), F.lit("").alias("msg"), items.alias("data"))
    return by_trademark.agg(F.to_json(doc, {"ignoreNullFields": "false"}).alias("payload"))


def hourly_traffic(spark: SparkSession, traffic_windows: DataFrame, day: str | None = None) -> DataFrame:
    """Visitors, visits and views per hour of the day; all 24 hours present."""
    rows = on_day(traffic_windows, day).withColumn("hour", F.substring("stt", 12, 2).cast("int"))
    sums = rows.groupBy("hour").agg(F.sum("uv_ct").alias("uv"), F.sum("sv_ct").alias("sv"),
                                    F.sum("pv_ct").alias("pv"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(F.broadcast(sums), "hour", "left")
    return out.select("hour", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("uv", "sv", "pv")])


def keyword_counts(keyword_windows: DataFrame, day: str | None = None) -> DataFrame:
    return (on_day(keyword_windows, day).groupBy("keyword")
            .agg(F.sum("keyword_count").cast("bigint").alias("ct")))


def _document(data: Column) -> Column:
    """``{status: 0, msg: "", data}`` as JSON text, nulls included."""
    return F.to_json(F.struct(F.lit(0).alias("status"), F.lit("").alias("msg"), data.alias("data")), {"ignoreNullFields": "false"})


def _series(name: str, values: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), values.alias("data"))


def daily_charts(traffic: DataFrame, keywords: DataFrame, sku_windows: DataFrame, province_windows: DataFrame) -> DataFrame:
    """``day, chart, payload``: the six dashboard documents of every day that any summary has.

    Takes stored summaries with their day ``dt``. Each chart is summed per day
    and name first, so a document gathers one entry per name: sets bounded by
    the catalogue, except for keywords.
    """
    days = reduce(DataFrame.unionByName, [s.select("dt") for s in (traffic, keywords, sku_windows, province_windows)]).distinct()

    def named(rows: DataFrame, name: str, value: Column) -> DataFrame:
        sums = rows.groupBy("dt", F.col(name).alias("name")).agg(value.alias("value"))
        return sums.groupBy("dt").agg(F.collect_list(F.struct("name", "value")).alias("all"))

    def chart(kind: str, found: DataFrame, data: Column) -> DataFrame:
        return days.join(found, "dt", "left").select(F.col("dt").alias("day"), F.lit(kind).alias("chart"), _document(data).alias("payload"))

    def filled(kind: str) -> Column:
        return F.coalesce("all", F.array().cast(f"array<struct<name: string, value: {kind}>>"))

    money = F.sum("order_amount").cast("decimal(38,2)")
    amounts = filled("decimal(38,2)")
    gmv = chart("gmv", sku_windows.groupBy("dt").agg(money.alias("value")), F.coalesce("value", _zero()))
    spu = chart("spu", named(sku_windows, "spu_name", money), F.struct(
        amounts["name"].alias("categories"), F.array(_series("spu名字", amounts["value"])).alias("series")))
    brands = chart("tm", named(sku_windows, "trademark_name", money), amounts)
    counts = chart("kw", named(keywords, "keyword", F.sum("keyword_count")), filled("bigint"))
    hours = F.sequence(F.lit(0), F.lit(23))
    views = (traffic.groupBy("dt", F.substring("stt", 12, 2).cast("int").alias("hour"))
             .agg(*[F.sum(f"{c}_ct").alias(c) for c in ("pv", "uv", "sv")]).groupBy("dt")
             .agg(*[F.map_from_entries(F.collect_list(F.struct("hour", c))).alias(c) for c in ("pv", "uv", "sv")]))

    def by_hour(measure: str) -> Column:
        return _series(measure, F.transform(hours, lambda h: F.coalesce(F.try_element_at(F.col(measure), h), F.lit(0))))

    hourly = chart("traffic", views, F.struct(hours.alias("categories"), F.array(*[by_hour(c) for c in ("pv", "uv", "sv")]).alias("series")))
    regions = (province_windows.groupBy("dt", F.col("province_name").alias("name")).agg(money.alias("value"), F.sum("order_count").alias("orders"))
               .groupBy("dt").agg(F.collect_list(F.struct("name", "value", F.array("orders").alias("tooltipValues"))).alias("all")))
    empty = F.array().cast("array<struct<name: string, value: decimal(38,2), tooltipValues: array<bigint>>>")
    province = chart("province", regions, F.struct(
        F.coalesce("all", empty).alias("mapData"), F.lit("销售额").alias("valueName"),
        F.array(F.lit("订单数")).alias("tooltipNames"), F.array(F.lit("个")).alias("tooltipUnits")))
    return reduce(DataFrame.unionByName, [gmv, spu, brands, hourly, province, counts])
