"""The clickstream split as a streaming job.

Each micro-batch validates its records, corrects ``is_new`` by each device's
first record so far, and writes the start, display, action, error and page
records and the quarantined rejects under the batch id.

A late record can turn out to be a device's first. If that moves the one day
on which the device may count as new, records written earlier are wrong. The
job therefore keeps every record that calls its device new, by day, and writes
those that change once more as corrections. ``read_split`` gives each record
in its latest form, which is what the batch job writes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from martflow.functions.timefmt import utc_day_ms
from martflow.operators import clickstream as cs
from martflow.sources.topics import spread, stream_topic_files
from martflow.streaming.microbatch import batch_path, read_before, start

_FIRST_SCHEMA = ("mid string, first struct<ts: bigint, arrived_at: timestamp, topic_partition: int, topic_offset: bigint, "
                 "is_new_raw: string>, batch int")
_NEW_SCHEMA = "topic_partition int, topic_offset bigint, arrived_at timestamp, value string, mid string, batch int, day date"
_SPLIT_SCHEMA = ("topic_partition int, topic_offset bigint, element int, reason string, value string, batch int, output string")

# Every so many batches the first records of all devices are written, in between only those that changed.
SNAPSHOT_BATCHES = 20


def _first_records(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Each device's first record in the batches before ``batch_id``; at most SNAPSHOT_BATCHES folders are read."""
    since = (batch_id - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES
    found = read_before(spark, root, batch_id, _FIRST_SCHEMA, since)
    return found.groupBy("mid").agg(F.min("first").alias("first"))


def _correct(spark: SparkSession, moved: DataFrame, batch_id: int, out_dir: str, state_dir: str) -> None:
    """Write earlier records anew whose device may be new on another day than thought. ``moved``: mid, was, anchor."""
    days = {day for row in moved.select("was", "anchor").distinct().collect() for day in row}
    if not days:
        return
    calling_new = read_before(spark, f"{state_dir}/new", batch_id, _NEW_SCHEMA).filter(F.col("day").isin(*days))
    changed = (calling_new.join(moved, "mid").filter((F.col("day") == F.col("was")) | (F.col("day") == F.col("anchor")))
               .select("topic_partition", "topic_offset", "arrived_at", "value"))
    records = cs.apply_anchors(cs.valid_records(changed), moved.select("mid", "anchor")).withColumn("common", cs.corrected_common())
    cs.split_rows(records).write.mode("overwrite").partitionBy("output").parquet(batch_path(f"{out_dir}/corrections", batch_id))


def split_batch(batch: DataFrame, batch_id: int, out_dir: str, state_dir: str) -> None:
    """Write one micro-batch of the split."""
    spark = batch.sparkSession
    classified = cs.classify(spread(batch), keep_text=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = cs.with_device(classified.filter(F.col("status") == "valid").drop("status"))
        firsts_root = f"{state_dir}/first"
        known = _first_records(spark, firsts_root, batch_id)
        both = known.withColumnRenamed("first", "old").join(cs.first_records(valid), "mid", "full")
        firsts = both.select("mid", "old", F.least("old", "first").alias("first"))
        if batch_id % SNAPSHOT_BATCHES:
            firsts = firsts.filter(~F.col("first").eqNullSafe(F.col("old")))
        firsts.write.mode("overwrite").parquet(batch_path(firsts_root, batch_id))
        written = spark.read.parquet(batch_path(firsts_root, batch_id))

        anchor = cs.anchor_day(F.col("first"))
        anchors = (known.unionByName(written.select("mid", "first")).groupBy("mid").agg(F.min("first").alias("first"))
                   .select("mid", anchor.alias("anchor")))
        records = cs.apply_anchors(valid.drop("value"), anchors).withColumn("common", cs.corrected_common())
        (cs.split_rows(records).unionByName(cs.reject_rows(classified))
         .write.mode("overwrite").partitionBy("output").parquet(batch_path(f"{out_dir}/records", batch_id)))
        (valid.filter((F.col("is_new_raw") == "1") & F.col("mid").isNotNull())
         .select("topic_partition", "topic_offset", "arrived_at", "value", "mid", utc_day_ms(F.col("ts")).alias("day"))
         .write.mode("overwrite").partitionBy("day").parquet(batch_path(f"{state_dir}/new", batch_id)))

        moved = (written.filter("old is not null").select("mid", cs.anchor_day(F.col("old")).alias("was"), anchor.alias("anchor"))
                 .filter("was != anchor"))
        _correct(spark, moved, batch_id, out_dir, state_dir)
    finally:
        classified.unpersist()


def write_split(topic: DataFrame, out_dir: str) -> None:
    """The split as a batch job over a whole topic, in the layout of the stream."""
    classified = cs.classify(topic, keep_text=True)
    records = cs.visitor_records(topic)
    (cs.split_rows(records).unionByName(cs.reject_rows(classified))
     .write.mode("overwrite").partitionBy("output").parquet(batch_path(f"{out_dir}/records", 0)))


def read_split(spark: SparkSession, out_dir: str) -> DataFrame:
    """What a split has written: ``output, topic_partition, topic_offset, element, reason, value``, each record in its latest form."""
    records = spark.read.schema(_SPLIT_SCHEMA).parquet(f"{out_dir}/records").drop("batch")
    try:
        spark.read.parquet(f"{out_dir}/corrections")
    except AnalysisException:  # nothing was ever corrected
        return records
    key = ["output", "topic_partition", "topic_offset", "element"]
    rest = F.struct("reason", "value")
    latest = (spark.read.schema(_SPLIT_SCHEMA).parquet(f"{out_dir}/corrections").groupBy(*key)
              .agg(F.max_by(rest, "batch").alias("latest")))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in key]
    joined = records.alias("r").join(latest.alias("c"), (same[0] & same[1] & same[2] & same[3]), "left")
    return joined.select(*[f"r.{c}" for c in key], "r.reason", F.coalesce("c.latest.value", "r.value").alias("value"))


def run_split(spark: SparkSession, topic_dir: str, out_dir: str, state_dir: str, checkpoint: str,
              available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the split over a topic folder; resumes from ``checkpoint`` after a restart."""
    stream = stream_topic_files(spark, topic_dir, max_files_per_trigger, starting="earliest")
    return start(stream, lambda df, bid: split_batch(df, bid, out_dir, state_dir), checkpoint,
                 available_now=available_now, name="clickstream_split")


def compare_splits(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Per output, how many rows two splits have, and how many only one of them has, copies and full content included."""
    content = F.sha2(F.concat_ws("\0", "reason", "value").cast("binary"), 256)
    rows = stream.withColumn("side", F.lit(1)).unionByName(batch.withColumn("side", F.lit(-1)))
    same = (rows.groupBy("output", "topic_partition", "topic_offset", "element", content.alias("content"))
            .agg(F.count_if(F.col("side") == 1).alias("s"), F.count_if(F.col("side") == -1).alias("b")))
    found = same.groupBy("output").agg(F.sum("s").alias("stream_rows"), F.sum("b").alias("batch_rows"),
                                       F.sum(F.greatest(F.col("s") - F.col("b"), F.lit(0))).alias("only_stream"),
                                       F.sum(F.greatest(F.col("b") - F.col("s"), F.lit(0))).alias("only_batch"))
    outputs = stream.sparkSession.createDataFrame([(name,) for name in cs.OUTPUTS], "output string")
    return outputs.join(found, "output", "left").na.fill(0)
