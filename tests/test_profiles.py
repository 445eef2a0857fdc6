"""Partial profiles, their store and jumps between batches, on small tables and rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import profile
from strata.plans import profiles, silver
from strata.session import fresh_lake
from strata.sources.catalog import SourceSpec
from tests.helpers import rows_of, same_rows

SPEC = SourceSpec("GiftCard", "bronze_gift_card", ("CardID",))
SCHEMA = "CardID long, Note string, Price double, ModifiedDate timestamp, source_file string"


def batch(spark, day, rows, stamp="03-00-00"):
    name = f"bronze/Shop/GiftCard/2026/01/{day:02}/GiftCard_2026-01-{day:02}_{stamp}.parquet"
    return spark.createDataFrame([(*r, dt.datetime(2026, 1, day), name) for r in rows], SCHEMA)


def test_running_profile_reads_new_batches_only(spark):
    store = profiles.ProfileStore(spark, fresh_lake(spark, "gift_profiles"))
    store.add(batch(spark, 1, []), SPEC)
    assert store.running().isEmpty()
    store.add(batch(spark, 1, [(1, "", 2.0), (1, "", 2.0), (2, None, None)]), SPEC)
    # The second day's rows alone: what the first day held comes from the store.
    store.add(batch(spark, 2, [(3, "b", 8.0)]), SPEC)
    got = {(r.load_date.day, r.column_name): r for r in store.running().collect()}
    note, price = got[2, "gc_Note"], got[2, "gc_Price"]
    assert (note.row_count, note.null_count, note.distinct_count, note.min_value, note.max_value, note.mean_value) == (4, 1, 2, "", "b", None)
    assert (price.distinct_count, price.min_value, price.max_value, price.mean_value) == (2, "2.0", "8.0", 4.0)
    assert got[1, "gc_Price"].row_count == 3 and len(got) == 8

    # A later file of the first day takes the place of that day's batch.
    store.add(batch(spark, 1, [(1, "z", None)], "09-00-00"), SPEC)
    got = {(r.load_date.day, r.column_name): r for r in store.running().collect()}
    assert (got[1, "gc_Price"].row_count, got[1, "gc_Price"].mean_value, got[2, "gc_Note"].max_value) == (1, None, "z")


def test_last_running_profile_equals_one_over_all_rows(spark, sf0001):
    running = profiles.running_profile(spark, sf0001).cache()
    last = running.groupBy("source_name").agg(F.max("load_date").alias("load_date"))
    columns = ["column_name", "min_value", "max_value", "distinct_count", "null_count", "mean_value"]
    for spec in (profiles.catalog.ORDER_HEADER, profiles.catalog.PRODUCT_MODEL, profiles.catalog.CUSTOMER):
        landed = silver.landed(spark, sf0001, spec)
        rows = profiles.landed_batches(landed, silver.daily_batch_list(landed), spec, ()).drop("batch_file")
        whole = rows_of([r.asDict() for r in profile.profile(rows).collect()], columns)
        got = rows_of([r.asDict() for r in running.join(last.where(F.col("source_name") == spec.source_name), ["source_name", "load_date"]).collect()], columns)
        assert same_rows(got, whole), spec.source_name


@pytest.mark.parametrize("nulls, distinct, mean, flags", [
    (1, 10, 4.0, (False, False, False)),
    (2, 15, 6.0, (False, False, False)),  # exactly at every limit
    (3, 16, 6.1, (True, True, True)),
    (1, 4, None, (False, True, False)),
])
def test_jumps(spark, nulls, distinct, mean, flags):
    rows = [("s", dt.date(2026, 1, 1), "c", 10, 1, 10, 4.0), ("s", dt.date(2026, 1, 5), "c", 10, nulls, distinct, mean)]
    df = spark.createDataFrame(rows, "source_name string, load_date date, column_name string, row_count long, null_count long, distinct_count long, mean_value double")
    (r,) = profiles.jumps(df).collect()
    assert (r.null_rate_jump, r.distinct_count_jump, r.mean_jump) == flags
    assert r.previous_date == dt.date(2026, 1, 1)


def test_drift_compares_with_the_previous_batch(spark, sf0001):
    drift = profiles.profile_drift(spark, sf0001).where("source_name = 'Product'").cache()
    dates = sorted({r.load_date for r in drift.select("load_date").distinct().collect()})
    assert {(r.previous_date, r.load_date) for r in drift.select("previous_date", "load_date").distinct().collect()} >= set(zip(dates, dates[1:]))
