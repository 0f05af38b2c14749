"""Clickstream: validating app log records, correcting ``is_new``, and the
five-way split into start, display, action, error and page outputs.

A log record is either a start record ``{"common", "start", "ts"}`` or a page
record ``{"common", "page", "displays", "actions", "ts"}``; either may carry
``err``. Section values are kept as text maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.json_text import TEXT_MAP, element_maps, overlay, parsed_ok, record_json, text_map, with_parsed
from martflow.functions.timefmt import utc_day_ms

POSITION = ["topic_partition", "topic_offset"]

LOG_SCHEMA = T.StructType([
    T.StructField("common", TEXT_MAP),
    T.StructField("start", T.StringType()),
    T.StructField("page", TEXT_MAP),
    T.StructField("err", TEXT_MAP),
    T.StructField("displays", T.ArrayType(T.VariantType())),
    T.StructField("actions", T.ArrayType(T.VariantType())),
    T.StructField("ts", T.LongType()),
])

# Reasons a record cannot be processed, in the order they are tested.
STATUSES = ("null", "not_json", "not_object", "missing_field", "valid")

OUTPUTS = ("start", "display", "action", "error", "page", "rejected")


def classify(topic: DataFrame, keep_text: bool = False) -> DataFrame:
    """Every record with its ``status`` and, when valid, its parsed sections; its text ``value`` on demand.

    ``status`` is ``null`` (empty message), ``not_json``, ``not_object``,
    ``missing_field`` (``common`` not an object or ``ts`` not an integer) or
    ``valid``. Each record is judged alone.
    """
    value = F.col("value")
    parsed = with_parsed(topic.select(*POSITION, "arrived_at", "value"), "value", LOG_SCHEMA)
    rec = F.col("_p.r")
    status = (F.when(value.isNull(), "null")
              .when(~parsed_ok(F.col("_p")), "not_json")
              .when(rec.isNull(), "not_object")
              .when(rec["common"].isNull() | rec["ts"].isNull(), "missing_field")
              .otherwise("valid"))
    text = ["value"] if keep_text else []
    out = parsed.select(*POSITION, "arrived_at", *text, status.alias("status"), rec.alias("r"))
    return out.select(*POSITION, "arrived_at", *text, "status",
                      *[F.when(F.col("status") == "valid", F.col(f"r.{f.name}")).alias(f.name)
                        for f in LOG_SCHEMA.fields])


def valid_records(topic: DataFrame) -> DataFrame:
    """Valid log records with ``mid`` and the raw ``is_new`` pulled out."""
    return with_device(classify(topic).filter(F.col("status") == "valid").drop("status"))


def with_device(valid: DataFrame) -> DataFrame:
    return (valid.withColumn("mid", F.col("common")["mid"])
            .withColumn("is_new_raw", F.col("common")["is_new"]))


def first_records(valid: DataFrame) -> DataFrame:
    """Per device: ``first``, its first record by ``ts`` and then arrival, with what that says of ``is_new``."""
    return (valid.filter(F.col("mid").isNotNull()).groupBy("mid")
            .agg(F.min(F.struct("ts", "arrived_at", *POSITION, "is_new_raw")).alias("first")))


def anchor_day(first: Column) -> Column:
    """The only day on which a device with this first record can be new."""
    day = utc_day_ms(first["ts"])
    return F.when(first["is_new_raw"] == "1", day).otherwise(F.date_sub(day, 1))


def device_anchors(valid: DataFrame) -> DataFrame:
    """Per device: the anchor date fixed by its first record (by ``ts``, then arrival).

    The anchor is the record's UTC date when it says ``is_new = '1'``, else
    the day before. The first record per device comes from a partial ``min``
    aggregate, so a device sending a large share of all records is reduced
    on every task.
    """
    return first_records(valid).select("mid", anchor_day(F.col("first")).alias("anchor"))


def apply_anchors(valid: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add the corrected ``is_new``: a ``'1'`` on a date other than the device's anchor becomes ``'0'``."""
    day = utc_day_ms(F.col("ts"))
    fixed = (F.when((F.col("is_new_raw") == "1") & (day != F.col("anchor")), F.lit("0"))
             .otherwise(F.col("is_new_raw")))
    return (valid.join(anchors, "mid", "left")
            .withColumn("is_new", fixed)
            .drop("anchor"))


def fix_new_visitor(valid: DataFrame) -> DataFrame:
    """Correct the app's ``is_new`` flag: only a device's first day may keep ``'1'``.

    Nothing becomes ``'1'``; records without a device keep their raw value.
    """
    return apply_anchors(valid, device_anchors(valid))


def corrected_common() -> Column:
    """``common`` with ``is_new`` replaced by the corrected value."""
    return F.transform_values(
        "common", lambda k, v: F.when(k == "is_new", F.col("is_new")).otherwise(v))


def visitor_records(topic: DataFrame) -> DataFrame:
    """Valid records with corrected ``is_new`` and ``common``."""
    return fix_new_visitor(valid_records(topic)).withColumn("common", corrected_common())


def starts(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("start").isNotNull())
            .select(*POSITION, "common", text_map(F.col("start")).alias("start"), "err", "ts"))


def _elements(records: DataFrame, list_col: str, index_name: str) -> DataFrame:
    base = records.filter(F.col("start").isNull() & F.col(list_col).isNotNull())
    exploded = base.select(*POSITION, "common", "page", "ts",
                           F.posexplode(element_maps(F.col(list_col))).alias("_pos", "_elem"))
    return (exploded.filter(F.col("_elem").isNotNull())
            .withColumn(index_name, (F.col("_pos") + 1).cast("int")))


def displays(records: DataFrame) -> DataFrame:
    """One row per impression: element, then common, then ``ts``, then page; later wins."""
    el = (_elements(records, "displays", "display_index")
          .withColumn("_ts", F.create_map(F.lit("ts"), F.col("ts").cast("string"))))
    return el.select(*POSITION, "display_index",
                     overlay(F.col("_elem"), F.col("common"), F.col("_ts"), F.col("page")).alias("fields"))


def actions(records: DataFrame) -> DataFrame:
    """One row per action: element, then common, then page; the record ``ts`` is not added."""
    el = _elements(records, "actions", "action_index")
    return el.select(*POSITION, "action_index",
                     overlay(F.col("_elem"), F.col("common"), F.col("page")).alias("fields"))


def errors(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("start").isNull() & F.col("err").isNotNull())
            .select(*POSITION, "common", "page", "err", "ts"))


def page_records(records: DataFrame) -> DataFrame:
    """Page views: valid, not a start, with a ``page`` object."""
    return records.filter(F.col("start").isNull() & F.col("page").isNotNull())


def pages(records: DataFrame) -> DataFrame:
    return page_records(records).select(*POSITION, "common", "page", "ts")


_PARTS = "array<struct<output: string, element: int, item: map<string,string>>>"


def _parts() -> Column:
    """What a record gives: one entry for each output, and for displays and actions one per object in the list."""
    view = F.col("start").isNull()

    def whole(output: str, given: Column) -> Column:
        return F.when(given, F.array(F.struct(F.lit(output), F.lit(None), F.lit(None))).cast(_PARTS))

    def elements(output: str, list_col: str) -> Column:
        numbered = F.transform(element_maps(F.col(list_col)), lambda item, i: F.struct(F.lit(output), i + 1, item.alias("item")))
        return F.when(view, F.filter(numbered, lambda part: part["item"].isNotNull()).cast(_PARTS))

    found = [whole("start", ~view), elements("display", "displays"), elements("action", "actions"),
             whole("error", view & F.col("err").isNotNull()), whole("page", view & F.col("page").isNotNull())]
    return F.concat(*[F.coalesce(part, F.array().cast(_PARTS)) for part in found])


def split_rows(records: DataFrame) -> DataFrame:
    """All records of the five outputs as text: ``output, topic_partition, topic_offset, element, reason, value``.

    ``element`` numbers displays and actions within their record. The values
    are those of :func:`starts`, :func:`displays`, :func:`actions`,
    :func:`errors` and :func:`pages`, made in one pass, so that a record is
    parsed and joined once for all of them.
    """
    rows = records.select(*POSITION, "common", "start", "page", "err", "ts", F.explode(_parts()).alias("part")).select(
        "*", F.create_map(F.lit("ts"), F.col("ts").cast("string")).alias("_ts"), "part.*")
    item, common, page = F.col("item"), F.col("common"), F.col("page")
    texts = {"start": record_json(*POSITION, "common", text_map(F.col("start")).alias("start"), "err", "ts"),
             "display": record_json(*POSITION, F.col("element").alias("display_index"), overlay(item, common, F.col("_ts"), page).alias("fields")),
             "action": record_json(*POSITION, F.col("element").alias("action_index"), overlay(item, common, page).alias("fields")),
             "error": record_json(*POSITION, "common", "page", "err", "ts"),
             "page": record_json(*POSITION, "common", "page", "ts")}
    value = F.coalesce(*[F.when(F.col("output") == output, text) for output, text in texts.items()])
    return rows.select("output", *POSITION, "element", F.lit(None).cast("string").alias("reason"), value.alias("value"))


def reject_rows(classified: DataFrame) -> DataFrame:
    """Records that are not valid, with the reason and their text, in the columns of :func:`split_rows`."""
    return classified.filter(F.col("status") != "valid").select(
        F.lit("rejected").alias("output"), *POSITION, F.lit(None).cast("int").alias("element"), F.col("status").alias("reason"), "value")


def split_counts(topic: DataFrame) -> DataFrame:
    """Row count of each split output, in one pass over the topic.

    Element counts only include object elements, as the display and action
    outputs do.
    """
    c = classify(topic)
    valid = F.col("status") == "valid"
    non_start = valid & F.col("start").isNull()

    def objects(list_col: str) -> Column:
        only = F.filter(element_maps(F.col(list_col)), lambda e: e.isNotNull())
        return F.when(non_start & F.col(list_col).isNotNull(), F.size(only)).otherwise(0)

    agg = c.agg(
        F.sum(F.when(valid & F.col("start").isNotNull(), 1).otherwise(0)).alias("start"),
        F.sum(objects("displays")).alias("display"),
        F.sum(objects("actions")).alias("action"),
        F.sum(F.when(non_start & F.col("err").isNotNull(), 1).otherwise(0)).alias("error"),
        F.sum(F.when(non_start & F.col("page").isNotNull(), 1).otherwise(0)).alias("page"),
        F.sum(F.when(~valid, 1).otherwise(0)).alias("rejected"),
    )
    stack = ", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in OUTPUTS)
    return agg.selectExpr(f"stack({len(OUTPUTS)}, {stack}) as (output, rows)").select(
        "output", F.col("rows").cast("bigint"))


PAGE_TOPIC_SCHEMA = T.StructType([
    T.StructField("common", TEXT_MAP),
    T.StructField("page", TEXT_MAP),
    T.StructField("ts", T.LongType()),
])


def read_page_topic(topic: DataFrame) -> DataFrame:
    """Decode records into the declared ``common``, ``page`` and ``ts`` columns.

    Only JSON objects give rows; other fields are ignored, and a section that
    is absent or of the wrong kind is null.
    """
    parsed = with_parsed(topic.select(*POSITION, "value"), "value", PAGE_TOPIC_SCHEMA)
    return (parsed.filter(parsed_ok(F.col("_p")) & F.col("_p.r").isNotNull())
            .select(*POSITION, F.col("_p.r.common").alias("common"), F.col("_p.r.page").alias("page"),
                    F.col("_p.r.ts").alias("ts")))
