"""Batch writers: what is written reads back as the query result, and rewriting changes nothing."""

import datetime as dt
import os

from martflow import queries
from martflow.plans.jobs import read_summary, write_dimensions, write_keyed, write_summary_rows


def test_summary_batches_of_one_day_stand_beside_each_other(spark, scratch_dir):
    rows = [spark.createDataFrame([("2026-11-02 00:00:0%d" % (5 * k), k)], "stt string, n int") for k in range(2)]
    path = os.path.join(scratch_dir, "summary")
    for _ in range(2):
        for batch_id, batch in enumerate(rows):
            write_summary_rows(batch, path, batch_id)
    assert sorted(r.n for r in read_summary(spark, path).collect()) == [0, 1]
    assert read_summary(spark, path, dt.date(2026, 11, 3)).count() == 0


def test_dimension_writer(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    dims = queries.dim_sync(spark, tables)
    path = os.path.join(scratch_dir, "dims")
    write_dimensions(dims, path)
    write_dimensions(dims, path)
    back = spark.read.parquet(path).select("sink_table", "id", "fields")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, dims.collect()))


def test_keyed_writer(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log = queries.write_upsert_log(spark, tables)
    path = os.path.join(scratch_dir, "keyed")
    write_keyed(log, path, 3)
    write_keyed(log, path, 3)
    assert spark.read.parquet(path).count() == log.count()


def test_dimension_catalog_follows_rules(spark, scratch_dir):
    tables_df = spark.createDataFrame(
        [("dim_a", ["id", "name"], "id", dt.datetime(2026, 11, 1)), ("dim_b", ["id"], "id", dt.datetime(2026, 11, 1))],
        "sink_table string, columns array<string>, primary_key string, created_at timestamp")
    from martflow.plans.jobs import sync_dimension_catalog

    first = sync_dimension_catalog(spark, tables_df, "dims_test", os.path.join(scratch_dir, "dims"))
    assert sum(s.startswith("CREATE") for s in first) == 2
    assert sync_dimension_catalog(spark, tables_df, "dims_test", os.path.join(scratch_dir, "dims")) == []
    # dim_a's rule changed, dim_b's rule was deleted.
    changed = spark.createDataFrame([("dim_a", ["id", "name", "x"], "id", dt.datetime(2026, 11, 6))],
                                    "sink_table string, columns array<string>, primary_key string, created_at timestamp")
    stmts = sync_dimension_catalog(spark, changed, "dims_test", os.path.join(scratch_dir, "dims"))
    assert {s.split()[0] for s in stmts} == {"DROP", "CREATE"}
    names = {t.name for t in spark.catalog.listTables("dims_test")}
    assert names == {"dim_a"}
    assert [c.name for c in spark.catalog.listColumns("dims_test.dim_a")] == ["id", "name", "x"]
