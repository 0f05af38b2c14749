"""One history per product equals the separate lookups at every moment."""

import os
import random

from pyspark.sql import functions as F

from martflow import queries
from martflow.operators import catalogue as cat
from martflow.operators.product_history import ATTRIBUTES, product_history, with_product
from martflow.sources.changes import live_changes, read_change_feed
from tests.build import change, topic


def versions(spark, changes):
    return cat.versions(live_changes(read_change_feed(topic(spark, changes))))


def test_worked_case(spark):
    """Made up: a brand renamed and named back, a price change, and a category that appears late."""
    sku = {"id": 1, "sku_name": "cup", "spu_id": None, "tm_id": 7, "category3_id": 3, "price": 5}
    found = product_history(versions(spark, [
        change("sku_info", "insert", sku, 100), change("base_trademark", "insert", {"id": 7, "tm_name": "A"}, 50),
        change("sku_info", "update", {**sku, "price": 6}, 120), change("base_trademark", "update", {"id": 7, "tm_name": "B"}, 200),
        change("base_category3", "insert", {"id": 3, "name": "cups", "category2_id": 9}, 250),
        change("base_trademark", "update", {"id": 7, "tm_name": "A"}, 300), change("sku_info", "insert", {"id": 2}, 10)]))
    rows = [(r.sku_id, r.valid_from, r.valid_to, r.tm_name, r.category3_name, r.category2_id) for r in found.orderBy("sku_id", "valid_from").collect()]
    assert rows == [("1", 100, 200, "A", None, None), ("1", 200, 250, "B", None, None), ("1", 250, 300, "B", "cups", "9"),
                    ("1", 300, None, "A", "cups", "9"), ("2", 10, None, None, None, None)]


def test_equals_the_lookups_at_every_change(spark):
    rng = random.Random(4)
    pick = lambda: rng.choice([None, 1, 2, 3])
    row = {
        "sku_info": lambda: {"sku_name": rng.choice("ab"), "spu_id": pick(), "tm_id": pick(), "category3_id": pick()},
        "spu_info": lambda: {"spu_name": rng.choice("ab")}, "base_trademark": lambda: {"tm_name": rng.choice("ab")},
        "base_category3": lambda: {"name": rng.choice("ab"), "category2_id": pick()},
        "base_category2": lambda: {"name": rng.choice("ab"), "category1_id": pick()}, "base_category1": lambda: {"name": rng.choice("ab")}}
    changes = [change(t, "update", {"id": rng.randint(1, 3), **row[t]()}, rng.randint(1, 60)) for t in rng.choices(list(row), k=150)]
    catalogue = versions(spark, changes)
    history = product_history(catalogue).cache()
    moments = spark.range(0, 62).select(F.col("id").alias("at"), F.explode(F.array(*[F.lit(str(k)) for k in range(1, 5)])).alias("sku"))
    columns = ["at", "sku", *ATTRIBUTES]
    one = with_product(moments, history, F.col("sku"), F.col("at")).select(*columns)
    six = cat.product_attributes(moments, catalogue, "sku", F.col("at")).select(*columns)
    assert one.exceptAll(six).isEmpty() and six.exceptAll(one).isEmpty() and one.count() == 62 * 4
    spans = history.collect()
    follows = {(s.sku_id, s.valid_from): s for s in spans}
    for s in spans:
        if s.valid_to is not None:
            following = follows[(s.sku_id, s.valid_to)]
            assert any(s[a] != following[a] for a in ATTRIBUTES)


def test_current_spans_equal_the_products(spark, tables_dir):
    current = queries.product_history(spark, tables_dir).filter("valid_to is null").drop("valid_from", "valid_to")
    products = queries.enrich_product(spark, tables_dir).select(*current.columns)
    assert products.count() > 100 and current.exceptAll(products).isEmpty() and products.exceptAll(current).isEmpty()
