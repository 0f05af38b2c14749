"""One history per product: brand, product line and categories as they held over time.

A product's attributes come from six catalogue tables, each with versions of
its own. Their validity spans are laid over one another, link by link, so that
a product has one list of spans, and a summary finds all attributes with one
as-of join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.relational import norm_id
from martflow.sources.changes import d

ATTRIBUTES = ["sku_name", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name",
              "category2_id", "category2_name", "category1_id", "category1_name"]

# Links from the product outwards: the id column, the table that it leads to, and what is taken from there.
_LINKS = (
    ("spu_id", "spu_info", {"spu_name": "spu_name"}),
    ("tm_id", "base_trademark", {"tm_name": "tm_name"}),
    ("category3_id", "base_category3", {"category3_name": "name", "category2_id": "category2_id"}),
    ("category2_id", "base_category2", {"category2_name": "name", "category1_id": "category1_id"}),
    ("category1_id", "base_category1", {"category1_name": "name"}),
)

# Stands for the end of a span that is still open, and for the time before every change.
_OPEN, _BEGIN = (1 << 62), -(1 << 62)


def _spans(versions: DataFrame, table: str, fields: dict[str, str]) -> DataFrame:
    """An id's spans without gaps: the time before its first version has nulls."""
    found = versions.filter(F.col("table_name") == table).select(
        F.col("id").alias("_id"), F.col("valid_from").alias("_from"), F.coalesce("valid_to", F.lit(_OPEN)).alias("_to"),
        *[d(key).alias(name) for name, key in fields.items()])
    before = found.groupBy("_id").agg(F.lit(_BEGIN).alias("_from"), F.min("_from").alias("_to"))
    return found.unionByName(before, allowMissingColumns=True)


def _laid_over(history: DataFrame, link: tuple[str, str, dict[str, str]], versions: DataFrame) -> DataFrame:
    """Cuts each span where the row that it refers to changes, and adds that row's attributes."""
    id_column, table, fields = link
    spans = _spans(versions, table, fields)
    joined = history.join(spans, (norm_id(F.col(id_column)) == F.col("_id")) & (F.col("valid_from") < F.col("_to"))
                          & (F.col("_from") < F.col("valid_to")), "left")
    return (joined.withColumn("valid_from", F.greatest("valid_from", "_from")).withColumn("valid_to", F.least("valid_to", "_to"))
            .drop("_id", "_from", "_to"))


def product_history(versions: DataFrame) -> DataFrame:
    """``sku_id, valid_from, valid_to`` and the attributes of every product and span.

    ``versions`` are those of the catalogue. Times are epoch seconds; the
    current span has no end. Neighbouring spans differ in some attribute: a
    change of price alone starts none.
    """
    skus = _spans(versions, "sku_info", {"sku_id": "id", "sku_name": "sku_name", "spu_id": "spu_id", "tm_id": "tm_id",
                                         "category3_id": "category3_id"}).filter(F.col("_from") != _BEGIN)
    skus = skus.withColumnsRenamed({"_id": "key", "_from": "valid_from", "_to": "valid_to"})
    full = reduce(lambda history, link: _laid_over(history, link, versions), _LINKS, skus)
    # A product has few spans.
    time = Window.partitionBy("key").orderBy("valid_from")
    state = F.struct(*ATTRIBUTES)
    starts = (full.withColumn("_before", F.lag(F.struct(state.alias("s"))).over(time))
              .withColumn("sku_id", F.last("sku_id").over(time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .filter(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before.s"))))
    return starts.select("sku_id", "valid_from", F.lead("valid_from").over(time).alias("valid_to"), *ATTRIBUTES)


def with_product(df: DataFrame, history: DataFrame, sku: Column, at_seconds: Column) -> DataFrame:
    """Adds the product's attributes as they were at a time; nulls for unknown products and times before their first change."""
    spans = history.select(norm_id(F.col("sku_id")).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), *ATTRIBUTES)
    held = (F.col("_from") <= at_seconds) & (F.col("_to").isNull() | (at_seconds < F.col("_to")))
    return df.join(spans, (norm_id(sku) == F.col("_key")) & held, "left").drop("_key", "_from", "_to")
