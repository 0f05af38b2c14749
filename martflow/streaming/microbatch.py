"""Running jobs as Structured Streaming micro-batches.

A job is a function ``(batch_df, batch_id) -> None`` that writes its outputs
under folders named by the batch id, so a batch replayed after a failure
overwrites its own earlier attempt: with a checkpoint the outputs hold every
input row exactly once. State that must outlive a batch (device anchors,
first-seen keys) is kept as tables in a state folder, one folder per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException


def start(stream: DataFrame, job: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = False, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``job`` over ``stream`` with a checkpoint.

    ``available_now`` processes what is there and stops (backfills, tests);
    otherwise batches run every ``processing_time`` (default as fast as data comes).
    """
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_before(spark: SparkSession, root: str, batch_id: int, schema: str, since: int = 0) -> DataFrame:
    """Rows of the state folders written by the batches from ``since`` up to, but not with, ``batch_id``.

    A replay of ``batch_id`` ignores what its own earlier attempt wrote.
    ``schema`` has the columns of the folders' names too.
    """
    try:
        spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).parquet(root).filter((F.col("batch") >= since) & (F.col("batch") < batch_id)).drop("batch")
