"""Batch jobs that write what the queries compute: fact topics, summary tables and dashboards from them.

Every job covers its whole input and replaces what an earlier run wrote, so a
run that was cut short is simply run again: no row is lost and none repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from martflow import queries
from martflow.plans import dashboards
from martflow.plans.jobs import fact_records, publish_records, read_summary, sync_dimension_catalog, write_dimensions, write_summary_rows

SUMMARIES = {f.__name__: f for f in (
    queries.keyword_window, queries.traffic_window, queries.page_visitors_window, queries.login_window, queries.register_window,
    queries.cart_users_window, queries.paying_users_window, queries.sku_order_window, queries.province_order_window,
    queries.refund_window)}


def publish_facts(spark: SparkSession, tables_dir: str, path: str | None = None, brokers: str | None = None,
                  topics: Collection[str] = tuple(queries.FACT_TOPICS)) -> None:
    """Write facts as text records to their topics: on ``brokers`` if given, else in folders under ``path``."""
    tables = queries.Tables(spark, tables_dir)
    for topic in topics:
        publish_records(fact_records({topic: queries.FACT_TOPICS[topic](tables)}), path, brokers=brokers)


def store_summaries(spark: SparkSession, tables_dir: str, store: str, names: Collection[str] = tuple(SUMMARIES)) -> None:
    """Write summary tables under ``store``, one folder each, partitioned by day."""
    for name in names:
        write_summary_rows(SUMMARIES[name](spark, tables_dir), f"{store}/{name}")


def stored_charts(spark: SparkSession, store: str, day: dt.date | None = None) -> DataFrame:
    """The dashboard documents of ``day`` (default: of every day), from stored summaries; only its folders are read."""
    names = ("traffic_window", "keyword_window", "sku_order_window", "province_order_window")
    return dashboards.daily_charts(*[read_summary(spark, f"{store}/{name}", day) for name in names])


def sync_dimensions(spark: SparkSession, tables_dir: str, database: str, location: str, store: str) -> list[str]:
    """Create, drop and re-create dimension tables as their rules say, and write their current rows to ``store``."""
    statements = sync_dimension_catalog(spark, queries.sync_dimension_tables(spark, tables_dir), database, location)
    write_dimensions(queries.dim_sync(spark, tables_dir), store)
    return statements
