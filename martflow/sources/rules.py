"""Routing rules: decoding their change events and the rule state over time.

A rule says where changes of a source table go: a dimension table
(``sink_type = 'dim'``) or a fact topic (``'dwd'``), which columns to keep,
the key, and for facts an optional condition. Rules change while jobs run;
a change is routed by the rules in force when it arrived.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.json_text import TEXT_MAP, parsed_ok, with_parsed

RULE_FIELDS = ["source_table", "source_type", "sink_table", "sink_type",
               "sink_columns", "sink_pk", "sink_extend"]
RULE_KEY = ["source_table", "source_type", "sink_table"]

_EVENT_SCHEMA = T.StructType([
    T.StructField("before", TEXT_MAP),
    T.StructField("after", TEXT_MAP),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])


def read_rule_changes(events: DataFrame) -> DataFrame:
    """One rule row per change event that is a JSON object.

    The rule is ``before`` for a delete (``op = 'd'``), else ``after``.
    Columns: ``event_pos``, ``event_time``, ``op``, the seven rule fields, ``ts_ms``.
    """
    parsed = (with_parsed(events.select("event_pos", "event_time", "value"), "value", _EVENT_SCHEMA)
              .filter(parsed_ok(F.col("_p")) & F.col("_p.r").isNotNull())
              .select("event_pos", "event_time", F.col("_p.r").alias("e")))
    rule = F.when(F.col("e.op") == "d", F.col("e.before")).otherwise(F.col("e.after"))
    return parsed.select(
        "event_pos", "event_time", F.col("e.op").alias("op"),
        *[rule[f].alias(f) for f in RULE_FIELDS],
        F.col("e.ts_ms").alias("ts_ms"))


def _ordered_events(rules: DataFrame) -> DataFrame:
    # Replayed copies share event_pos; keep one of each.
    return rules.dropDuplicates(["event_pos"])


def current_rules(rules: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Rules in force at ``at`` (default: after every event).

    Per rule key the latest event by ``(event_time, event_pos)`` decides; a
    delete removes the rule.
    """
    ev = _ordered_events(rules)
    if at is not None:
        ev = ev.filter(F.col("event_time") <= F.lit(at))
    last = (ev.groupBy(*RULE_KEY)
            .agg(F.max_by(F.struct("op", *[f for f in RULE_FIELDS if f not in RULE_KEY]),
                          F.struct("event_time", "event_pos")).alias("r"),
                 F.max(F.struct("event_time", "event_pos")).alias("at")))
    return (last.filter(F.col("r.op") != "d")
            .select(*RULE_KEY, *[F.col(f"r.{f}").alias(f) for f in RULE_FIELDS if f not in RULE_KEY],
                    F.col("at.event_time").alias("changed_at"))
            .select(*RULE_FIELDS, "changed_at"))


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Each rule version with the time span it was in force: ``[valid_from, valid_to)``.

    ``valid_to`` is null while the version is still current. Deleted rules
    have no span after their delete. ``from_snapshot`` marks a rule's first
    version when the initial read gave it. The table has one row per rule event, so
    it stays as small as the rule table itself.
    """
    ev = _ordered_events(rules)
    w = Window.partitionBy(*RULE_KEY).orderBy("event_time", "event_pos")
    first = F.lag("op").over(w).isNull()
    spans = (ev.withColumn("valid_from", F.col("event_time"))
             .withColumn("from_snapshot", first & F.coalesce(F.col("op") == "r", F.lit(False)))
             .withColumn("valid_to", F.lead("event_time").over(w)))
    return (spans.filter((F.col("op") != "d")
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
            .select(*RULE_FIELDS, "valid_from", "valid_to", "from_snapshot"))


def in_force(at_col, rules_prefix: str = "") -> "F.Column":
    """Condition: the rule span contains the instant ``at_col``."""
    vf = F.col(f"{rules_prefix}valid_from")
    vt = F.col(f"{rules_prefix}valid_to")
    return (vf <= at_col) & (vt.isNull() | (at_col < vt))
