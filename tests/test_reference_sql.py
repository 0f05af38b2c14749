"""Each query against its reference SQL, over the sf0.01 tables and the odd-rows tables."""

import pytest

from martflow import queries
from martflow.reference_sql import CHECKS, PARTIAL_CHECKS
from tests.oracle import duck, spark_rows, sql_rows

# Summaries stamp rows with the emission time, which is not fixed.
_EMITTED = {"traffic_window", "page_visitors_window", "login_window", "sku_order_window",
            "province_order_window", "register_window", "paying_users_window", "cart_users_window", "refund_window"}


def _check(spark, folder, name, sql):
    sdf = getattr(queries, name)(spark, folder)
    con = duck(folder)
    ignore = ("ts",) if name in _EMITTED else ()
    cols, expected = sql_rows(con, sql, ignore)
    actual = spark_rows(sdf, cols)
    missing, extra = expected - actual, actual - expected
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, {sum(extra.values())} extra of {sum(expected.values())}; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
    return sum(expected.values())


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_reference(spark, tables_dir, name):
    _check(spark, tables_dir, name, CHECKS[name])


@pytest.mark.parametrize("name", sorted(PARTIAL_CHECKS))
def test_columns_match_reference(spark, tables_dir, name):
    _check(spark, tables_dir, name, PARTIAL_CHECKS[name])


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_odd_rows_match_reference(spark, odd_dir, name):
    _check(spark, odd_dir, name, CHECKS[name])
