"""Shapes of the physical plans: built-in expressions only, pushed predicates, single scans."""

import datetime as dt

from strata.operators import profile
from strata.plans import silver
from strata.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_reads_the_table_once_per_branch(spark, sf0001):
    rows = read_table(spark, sf0001, "bronze_order_header")
    df = profile.profile(rows)
    text = plan_text(df)
    # One aggregation for the statistics and one for the distinct values;
    # no per-column jobs.
    assert text.count("FileScan parquet") <= 2


def test_daily_batch_selection_is_broadcast(spark, sf0001):
    text = plan_text(silver.silver_order_detail(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_silver_plans_avoid_methods_that_java_leaves_uncompiled(spark, sf0001):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    silver.silver_order_detail(spark, sf0001)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
