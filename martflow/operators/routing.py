"""Rule-driven routing of business changes to dimension tables and fact topics.

Rules are joined to each change by source table and by the rule span holding
the change's arrival time, so a rule change takes effect from the next change
that arrives after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.json_text import STRICT, TEXT_MAP, empty_text_map, restrict_keys, split_list
from martflow.functions.relational import arrival_order, latest
from martflow.sources.changes import of_tables
from martflow.sources.rules import current_rules, in_force

POSITION = ["topic_partition", "topic_offset"]

_CONDITION = T.StructType([T.StructField("data", TEXT_MAP), T.StructField("old", TEXT_MAP)])


def prune(data: Column, sink_columns: Column, op_type: Column | None = None) -> Column:
    """Row image cut down to the rule's column list, plus ``op_type`` when given."""
    cols = F.coalesce(split_list(sink_columns), F.array().cast("array<string>"))
    kept = restrict_keys(data, cols)
    if op_type is None:
        return kept
    kept = F.map_filter(kept, lambda k, v: k != "op_type")
    return F.map_concat(kept, F.create_map(F.lit("op_type"), op_type))


def _rules_at_arrival(live: DataFrame, spans: DataFrame, sink_type: str, how: str = "inner",
                      match_type: bool = False) -> DataFrame:
    rules = spans.filter(F.col("sink_type") == sink_type)
    cond = (F.col("table_name") == F.col("source_table")) & in_force(F.col("arrived_at"))
    if sink_type == "dim":
        cond = cond & (F.col("source_type") == "ALL")
    if match_type:
        cond = cond & (F.col("source_type") == F.col("type"))
    return live.join(rules, cond, how)


def prune_with_rule(live: DataFrame, spans: DataFrame, table: str) -> DataFrame:
    """Each live change of ``table`` cut to the columns of its dimension rule at arrival.

    The rule snapshot is loaded before any change is read, so a rule that
    begins with it also holds for earlier changes. Changes without a rule are
    dropped.
    """
    joined = _rules_at_arrival(of_tables(live, table), spans.withColumn("valid_from", F.when(
        ~F.col("from_snapshot"), F.col("valid_from")).otherwise(F.lit("0001-01-01").cast("timestamp"))), "dim")
    return joined.select(*POSITION, prune(F.col("data"), F.col("sink_columns"), F.col("type")).alias("fields"))


def route_dimensions(live: DataFrame, spans: DataFrame) -> DataFrame:
    """Changes matched to the dimension rule of their table in force at arrival.

    Snapshot rows count as inserts. Columns: position, ``arrived_at``,
    ``sink_table``, ``fields`` (with ``op_type``), ``ts``.
    """
    joined = _rules_at_arrival(live, spans, "dim")
    return joined.select(*POSITION, "arrived_at", "sink_table",
                         prune(F.col("data"), F.col("sink_columns"), F.col("type")).alias("fields"), "ts")


def condition_holds(sink_extend: Column) -> Column:
    """A fact rule's condition: null, or every listed data and old value equals the change's."""
    cond = F.from_json(sink_extend, _CONDITION, STRICT)

    def all_equal(part: str, image: str) -> Column:
        entries = F.map_entries(F.coalesce(cond[part], empty_text_map()))
        return F.forall(entries, lambda e: F.col(image)[e["key"]].eqNullSafe(e["value"]))

    parsed_ok = cond.isNotNull() & (cond["data"].isNotNull() | cond["old"].isNotNull())
    return sink_extend.isNull() | (parsed_ok & all_equal("data", "data") & all_equal("old", "old"))


def route_facts(live: DataFrame, spans: DataFrame) -> DataFrame:
    """Changes matched to fact rules by table, operation and condition, at arrival.

    One row per change and matching rule. Columns: position, ``arrived_at``,
    ``sink_table``, ``fields``, ``ts`` and the rule's ``source_type`` and
    ``sink_extend``.
    """
    joined = _rules_at_arrival(live, spans, "dwd", match_type=True)
    return (joined.filter(condition_holds(F.col("sink_extend")))
            .select(*POSITION, "arrived_at", "sink_table",
                    prune(F.col("data"), F.col("sink_columns")).alias("fields"), "ts",
                    "table_name", "source_type", "sink_extend", "data", "old"))


def dimension_tables(rules: DataFrame) -> DataFrame:
    """The dimension tables the current rules call for, with their columns and key."""
    cur = current_rules(rules).filter(F.col("sink_type") == "dim")
    pk = F.when(F.col("sink_pk").isNull() | (F.col("sink_pk") == ""), F.lit("id")).otherwise(F.col("sink_pk"))
    return cur.select("sink_table", split_list(F.col("sink_columns")).alias("columns"),
                      pk.alias("primary_key"), F.col("changed_at").alias("created_at"))


def upsert_rows(routed: DataFrame) -> DataFrame:
    """Last write per ``(sink_table, id)`` by ``(ts, arrival)``; ``op_type`` removed."""
    rows = (routed.withColumn("id", F.col("fields")["id"]).filter(F.col("id").isNotNull())
            .select("sink_table", "id", "ts", *arrival_order(), "fields"))
    last = latest(rows, ["sink_table", "id"], ["ts", *arrival_order()])
    return last.select("sink_table", "id",
                       F.map_filter("fields", lambda k, v: k != "op_type").alias("fields"))


def dimension_contents(routed: DataFrame, rules: DataFrame) -> DataFrame:
    """Final rows of every dimension table that exists at the end.

    A table is (re)created empty at its rule's latest create or update, so
    only rows routed after that instant count.
    """
    tables = dimension_tables(rules).select("sink_table", "created_at")
    kept = routed.join(tables, "sink_table").filter(F.col("arrived_at") >= F.col("created_at"))
    return upsert_rows(kept.drop("created_at"))
