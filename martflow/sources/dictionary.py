"""The code dictionary (``base_dic``): code to display name.

In production it lives in the shop database and is read over JDBC with the
filter pushed to the database; stored copies are read from Parquet. Names are
kept exactly as stored, trailing spaces included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = ["dic_code", "dic_name", "parent_code"]


def dictionary(table: DataFrame) -> DataFrame:
    return table.select(*COLUMNS)


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str = "base_dic",
                       properties: dict[str, str] | None = None, where: str | None = None) -> DataFrame:
    """Read a lookup table over JDBC once; ``where`` is pushed down to the database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if where:
        df = df.where(where)
    return df.select(*COLUMNS)
