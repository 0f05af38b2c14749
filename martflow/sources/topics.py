"""Topic readers.

A topic is read as rows of ``topic_partition, topic_offset, arrived_at,
value``. In production the rows come from Kafka; stored topics (and tests) use
a Parquet folder with the same columns. Batch and streaming reads return the
same columns, so every operator downstream works on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

TOPIC_COLUMNS = ["topic_partition", "topic_offset", "arrived_at", "value"]
TOPIC_SCHEMA = "topic_partition int, topic_offset bigint, arrived_at timestamp, value string"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic, in batch."""
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)


def spread(topic: DataFrame) -> DataFrame:
    """Hash-partition a topic by position when its scan gives fewer tasks than the cluster has cores.

    Large inputs already arrive in many splits and pass through unchanged;
    a small file in one row group would otherwise be parsed by one task.
    """
    cores = topic.sparkSession.sparkContext.defaultParallelism
    if topic.rdd.getNumPartitions() >= cores:
        return topic
    return topic.repartition(cores, "topic_partition", "topic_offset")


def read_raw_topic(topic: DataFrame) -> DataFrame:
    """Records with their positions, skipping empty (null) messages.

    Values are passed through byte for byte.
    """
    return topic.select(*TOPIC_COLUMNS).filter(F.col("value").isNotNull())


def stream_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       starting: str = "latest", start_marker: str | None = None) -> DataFrame:
    """A stored topic folder as a stream of new files.

    ``starting='latest'`` (the default) skips records that arrived before the
    query first started: that instant is kept in ``start_marker`` (a folder
    next to the query's checkpoint), written on first start and read back on
    restarts. ``starting='earliest'`` reads every record present on first start.
    After a restart the checkpoint resumes after the last committed file.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path).select(*TOPIC_COLUMNS)
    if starting == "latest":
        if not start_marker:
            raise ValueError("starting='latest' needs a start_marker folder")
        stream = stream.filter(F.col("arrived_at") >= F.lit(first_start(spark, start_marker)))
    elif starting != "earliest":
        raise ValueError(f"unknown starting position: {starting}")
    return stream


def first_start(spark: SparkSession, marker: str):
    """The instant a query first started, recorded once in ``marker``."""
    try:
        return spark.read.json(marker).collect()[0]["started_at"]
    except AnalysisException:  # no such folder yet: this is the first start
        pass
    now = spark.sql("SELECT current_timestamp() AS started_at")
    now.write.mode("errorifexists").json(marker)
    return spark.read.schema("started_at timestamp").json(marker).collect()[0]["started_at"]


def stream_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                 extra: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a stream with the topic columns.

    ``starting`` is ``latest`` (the default, newest offset on first start) or
    ``earliest``. Only committed records are read. After a restart the query's
    checkpoint, not ``starting``, decides where reading resumes.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("kafka.isolation.level", "read_committed"))
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    return (reader.load()
            .select(F.col("partition").cast("int").alias("topic_partition"),
                    F.col("offset").alias("topic_offset"),
                    F.col("timestamp").alias("arrived_at"),
                    F.col("value").cast("string").alias("value")))
