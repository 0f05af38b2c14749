"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one where a local session sets none."""
    folder = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_folder()


@cache
def _local_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="martflow-")


def unused(df: DataFrame, name: str) -> str:
    """A column name that `df` does not have, made from `name`."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, distinct_values: bool = False) -> DataFrame:
    """Write `df` as Parquet to a new folder in the shared one, and read it back.

    `distinct_values` says that hardly any value comes twice, as with hashes: looking for
    repeated ones is then spared.

    This cuts the lineage: what follows reads files that every executor can
    reach. The folders stay until the cluster expires its checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    writer = df.write.option("parquet.enable.dictionary", "false") if distinct_values else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
