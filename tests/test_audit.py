"""Sources found without code, watermarks tied to commits, and versions of keys, on small tables and rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators import merge
from strata.plans import audit, control, loads, silver
from strata.session import fresh_lake
from strata.sources import catalog


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def landed(rows, source, stamp, schema="SalesLT"):
    name = f"bronze/{schema}/{source}/{stamp[:10].replace('-', '/')}/{source}_{stamp}.parquet"
    return [(*r, name) for r in rows]


def test_watermarks_follow_commits_only(spark, sf0001):
    lake = loads.SilverLake(spark, fresh_lake(spark, "marks"))
    assert lake.watermarks().isEmpty()
    day = dt.date(2026, 1, 1)
    loads.load_source(spark, sf0001, lake, catalog.PRODUCT_CATEGORY, day, commit=False)
    loads.load_source(spark, sf0001, lake, catalog.PRODUCT, day)
    assert [r.source_name for r in lake.watermarks().collect()] == ["Product"]


def test_closed_runs_send_their_load_counts(spark, sf0001):
    log = control.store_from_log(spark, sf0001, "messages")
    staged = {r["pipeline_group_id"]: r["n"] for r in log.read("staging").groupBy("pipeline_group_id").agg(F.count_distinct("pipeline_run_id").alias("n")).collect()}
    log.send_messages(log.close_runs())
    sent = {r["pipeline_group_id"]: r["loads"] for r in spark.read.parquet(f"{log.path}/outbox").collect()}
    assert staged and all(sent[run] >= n > 0 for run, n in staged.items())


def replayed(batches):
    """Versions by key, applying one batch after the other."""
    history = {}
    for at in sorted({b[0] for b in batches}):
        newest = {}
        for _, key, changed, data in sorted((b for b in batches if b[0] == at), key=lambda b: b[2]):
            newest[key] = (changed, data)
        for key, (changed, data) in newest.items():
            versions = history.setdefault(key, [])
            if versions and versions[-1]["changed"] == changed:
                versions[-1]["data"] = data
            else:
                if versions:
                    versions[-1]["to"] = at
                versions.append({"changed": changed, "data": data, "from": at, "to": None})
    return {(k, n + 1, v["from"], v["to"], v["to"] is None, v["changed"], v["data"]) for k, vs in history.items() for n, v in enumerate(vs)}


def test_change_history_equals_a_replay(spark):
    rng = random.Random(4)
    day = lambda n: dt.datetime(2026, 1, 1 + n)
    batches = {(day(b), key, day(rng.randint(0, 3))): rng.randint(0, 99) for b in range(12) for key in range(20) for _ in range(rng.choice([0, 1, 1, 2]))}
    batches = [(*k, v) for k, v in batches.items()]
    df = spark.createDataFrame(batches, "batch_ts timestamp, k int, changed timestamp, data int")
    got = merge.change_history(df, ["k"], load_ts="batch_ts", changed="changed")
    assert {tuple(r) for r in got.select("k", "version", "valid_from", "valid_to", "is_current", "changed", "data").collect()} == replayed(batches)
    assert merge.change_history(df.limit(0), ["k"], load_ts="batch_ts", changed="changed").isEmpty()


def test_current_versions_equal_silver(spark, sf0001):
    for spec in audit.EVERY_SOURCE:
        held = silver.silver_table(spark, sf0001, spec).drop("created_by", "created_date", "last_updated_by", "last_updated_date")
        current = audit.source_history(spark, sf0001, spec).where("is_current").select(*held.columns)
        assert sorted_rows(current) == sorted_rows(held), spec.source_name


def test_key_history_has_one_form_for_all_sources(spark, sf0001):
    rows = audit.key_history(spark, sf0001)
    periods = rows.groupBy("source_name", "key_text").agg(F.count("*").alias("n"), F.max("version").alias("last"), F.count_if("is_current").alias("current"))
    assert periods.where("n <> last OR current <> 1").isEmpty()
    assert rows.select("source_name").distinct().count() == 11
