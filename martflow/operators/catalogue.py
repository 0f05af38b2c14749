"""The product and region catalogue as of a point in time.

Catalogue tables arrive in the change feed (a snapshot, then updates). Each
id's versions become validity spans ``[valid_from, valid_to)`` in change-ts
seconds; a lookup at time ``t`` joins on the id and picks the span holding
``t``. The catalogue is bounded by the product range, not by traffic, and
lookups run after aggregation, once per summary row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow import settings
from martflow.functions.relational import arrival_order, latest, norm_id
from martflow.sources.changes import d, of_tables

# An instant after every change: lookups at it see the final catalogue.
END_OF_INPUT = 1 << 60


def versions(live: DataFrame, tables=settings.CATALOGUE_TABLES) -> DataFrame:
    """``table_name, id, valid_from, valid_to, data`` for every catalogue version.

    Of several changes with one ts, the last to arrive wins.
    """
    rows = (of_tables(live, *tables).filter(F.col("ts").isNotNull())
            .select("table_name", norm_id(d("id")).alias("id"), "ts", *arrival_order(), "data")
            .filter(F.col("id").isNotNull()))
    last = latest(rows, ["table_name", "id", "ts"], arrival_order())
    w = Window.partitionBy("table_name", "id").orderBy("ts")
    return last.select("table_name", "id", F.col("ts").alias("valid_from"),
                       F.lead("ts").over(w).alias("valid_to"), "data")


def lookup(df: DataFrame, cat, table: str, id_col: Column, at_seconds: Column,
           fields: dict[str, str], prefix: str) -> DataFrame:
    """Left-join the version of ``table`` valid at ``at_seconds`` for ``id_col``.

    ``cat`` holds catalogue :func:`versions`. ``fields`` maps output column
    names to keys of the version's data; only these travel to the join.
    Unknown ids give nulls and keep the row.
    """
    v = cat.filter(F.col("table_name") == table).select(
        F.col("id").alias(f"{prefix}_id"), F.col("valid_from").alias(f"{prefix}_from"),
        F.col("valid_to").alias(f"{prefix}_to"), *[d(k).alias(name) for name, k in fields.items()])
    key = norm_id(id_col)
    cond = ((key == F.col(f"{prefix}_id")) & (F.col(f"{prefix}_from") <= at_seconds)
            & (F.col(f"{prefix}_to").isNull() | (at_seconds < F.col(f"{prefix}_to"))))
    return df.join(v, cond, "left").drop(f"{prefix}_id", f"{prefix}_from", f"{prefix}_to")


def product_attributes(df: DataFrame, cat, sku_col: str, at_seconds: Column) -> DataFrame:
    """Flatten the product snowflake for ``sku_col`` at ``at_seconds``.

    SKU gives product line, brand and category 3; category 3 gives category
    2, which gives category 1. A missing link leaves it and everything
    reached through it null.
    """
    out = lookup(df, cat, "sku_info", F.col(sku_col), at_seconds,
                 {"sku_name": "sku_name", "spu_id": "spu_id", "tm_id": "tm_id",
                  "category3_id": "category3_id"}, "_sku")
    out = lookup(out, cat, "spu_info", F.col("spu_id"), at_seconds, {"spu_name": "spu_name"}, "_spu")
    out = lookup(out, cat, "base_trademark", F.col("tm_id"), at_seconds, {"tm_name": "tm_name"}, "_tm")
    out = lookup(out, cat, "base_category3", F.col("category3_id"), at_seconds,
                 {"category2_id": "category2_id", "category3_name": "name"}, "_c3")
    out = lookup(out, cat, "base_category2", F.col("category2_id"), at_seconds,
                 {"category1_id": "category1_id", "category2_name": "name"}, "_c2")
    return lookup(out, cat, "base_category1", F.col("category1_id"), at_seconds, {"category1_name": "name"}, "_c1")
