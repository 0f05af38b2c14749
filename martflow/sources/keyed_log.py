"""Keyed (upsert) logs over the change feed.

A keyed log carries a JSON key and a JSON value per record; a null value
deletes the key. Reading one back keeps the latest record per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow import settings
from martflow.functions.json_text import parsed_ok, with_parsed
from martflow.functions.relational import arrival_order, latest
from martflow.sources.changes import CHANGE_SCHEMA, d, names_tables, strip_bootstrap


def current_rows(feed: DataFrame, database: str = settings.DATABASE) -> DataFrame:
    """The current row of every business record; deleted keys are absent.

    Key: ``(table_name, data.id)``. The change with the greatest ``ts``, then
    latest arrival, decides. Repeated deliveries do not change the result.
    """
    op = strip_bootstrap(F.col("type"))
    rows = (feed.filter((F.col("database") == database) & F.col("table_name").isNotNull()
                        & F.col("data").isNotNull() & F.map_contains_key("data", "id")
                        & op.isin("insert", "update", "delete"))
            .select("table_name", d("id").alias("id"), op.alias("op"), "ts", *arrival_order(), "data"))
    last = latest(rows, ["table_name", "id"], ["ts", *arrival_order()])
    return last.filter(F.col("op") != "delete").select("table_name", "id", "data")


def keyed_records(topic: DataFrame, table: str, database: str = settings.DATABASE) -> DataFrame:
    """Changes of ``table`` as keyed-log records, JSON types preserved.

    ``record_key`` is ``{"id": <data id>}``; ``record_value`` is the row image
    with every key kept (nulls as null), or null for a delete.
    """
    strict = with_parsed(topic.filter(names_tables([table])), "value", CHANGE_SCHEMA).filter(parsed_ok(F.col("_p")))
    rows = (strict.withColumn("_v", F.try_parse_json(F.col("value")))
            .filter((F.try_variant_get("_v", "$.database", "string") == database)
                    & (F.try_variant_get("_v", "$.table", "string") == table)
                    & F.try_variant_get("_v", "$.type", "string").isin("insert", "update", "delete")))
    data = F.try_variant_get("_v", "$.data", "variant")
    key = F.to_json(F.struct(F.try_variant_get("_v", "$.data.id", "variant").alias("id")),
                    {"ignoreNullFields": "false"})
    value = F.when(F.try_variant_get("_v", "$.type", "string") != "delete", F.to_json(data))
    return rows.select("topic_partition", "topic_offset", "arrived_at", key.alias("record_key"),
                       value.alias("record_value"),
                       F.try_variant_get("_v", "$.ts", "bigint").alias("ts"))


def read_keyed_log(records: DataFrame) -> DataFrame:
    """Latest value per ``record_key`` by ``(ts, arrival)``; deleted keys removed."""
    last = latest(records.select("record_key", "record_value", "ts", *arrival_order()),
                  ["record_key"], ["ts", *arrival_order()])
    return last.filter(F.col("record_value").isNotNull()).select("record_key", "record_value")
