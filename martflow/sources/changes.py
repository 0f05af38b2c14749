"""The database change feed: decoding, live changes and per-table slices.

Each record is one row change as captured from the shop database:
``{"database", "table", "type", "ts" (epoch s), "data", "old"}``. ``data`` and
``old`` are kept as text maps, so columns of any table pass through without a
per-table schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow import settings
from martflow.functions.json_text import TEXT_MAP, parsed_ok, with_parsed

CHANGE_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("data", TEXT_MAP),
    T.StructField("old", TEXT_MAP),
])

POSITION = ["topic_partition", "topic_offset"]

# Column by which stored changes are laid out in folders (``martflow.sources.change_store``).
STORED_TABLE = "stored_table"


def read_change_feed(topic: DataFrame) -> DataFrame:
    """One row per record that is a JSON object, with the row images as text maps.

    Columns: position, ``arrived_at``, ``database``, ``table_name``, ``type``,
    ``ts`` (null unless an integer), ``data``, ``old``, and the record's text
    ``value``, by which slices of one table skip other records unparsed.
    """
    parsed = with_parsed(topic.select(*POSITION, "arrived_at", "value"), "value", CHANGE_SCHEMA)
    return (parsed.filter(parsed_ok(F.col("_p")) & F.col("_p.r").isNotNull())
            .select(*POSITION, "arrived_at", "value", F.col("_p.r").alias("c"))
            .select(*POSITION, "arrived_at", "value",
                    F.col("c.database").alias("database"),
                    F.col("c.table").alias("table_name"),
                    F.col("c.type").alias("type"),
                    F.col("c.ts").alias("ts"),
                    F.col("c.data").alias("data"),
                    F.col("c.old").alias("old")))


def strip_bootstrap(type_col: Column) -> Column:
    return F.regexp_replace(type_col, "^" + settings.BOOTSTRAP_PREFIX, "")


def live_changes(feed: DataFrame, database: str = settings.DATABASE) -> DataFrame:
    """Usable business changes of ``database``: named table, insert or update
    (snapshot prefix removed), non-empty ``data``.

    Keeps the captured type as ``raw_type`` and the stripped one as ``type``.
    """
    op = strip_bootstrap(F.col("type"))
    return (feed.filter((F.col("database") == database) & F.col("table_name").isNotNull()
                        & op.isin("insert", "update")
                        & F.col("data").isNotNull() & (F.size("data") > 0))
            .withColumn("raw_type", F.col("type"))
            .withColumn("type", op))


def clean_changes(feed: DataFrame, database: str = settings.DATABASE) -> DataFrame:
    return live_changes(feed, database).select(
        *POSITION, "table_name", "type", "ts", "data", "old")


def names_tables(tables: Sequence[str]) -> Column:
    """False for records whose text cannot belong to any of ``tables``.

    It reads the text alone, so the optimiser applies it before the record is
    parsed. Texts with escaped letters pass, since they may spell a name.
    """
    text = F.col("value")
    found = text.contains("\\u")
    for table in tables:
        found = found | text.contains(f'"{table}"')
    return found


def of_tables(feed: DataFrame, *tables: str) -> DataFrame:
    """Changes of the given tables: of a stored feed only their folders are read, of others only their records parsed."""
    if STORED_TABLE in feed.columns:
        return feed.filter(F.col(STORED_TABLE).isin(*tables) & F.col("table_name").isin(*tables))
    return feed.filter(names_tables(tables) & F.col("table_name").isin(*tables))


def entity(live: DataFrame, table: str, raw_types: Sequence[str] | None = ("insert",),
           types: Sequence[str] | None = None) -> DataFrame:
    """Live changes of one table, by exact captured type or by stripped type."""
    out = of_tables(live, table)
    if raw_types is not None:
        out = out.filter(F.col("raw_type").isin(*raw_types))
    if types is not None:
        out = out.filter(F.col("type").isin(*types))
    return out


def d(key: str) -> Column:
    """Value of ``key`` in the row after the change."""
    return F.col("data")[key]


def o(key: str) -> Column:
    """Previous value of ``key`` in an update."""
    return F.col("old")[key]


def amount(text: Column) -> Column:
    """A money value as ``decimal(16,2)``; null when it does not read as a number."""
    return text.try_cast("decimal(38,10)").try_cast("decimal(16,2)")


def quantity(text: Column) -> Column:
    """A whole quantity as ``int``; null when it does not read as one."""
    return text.try_cast("int")
