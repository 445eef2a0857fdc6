"""Stateful loads: restart safety, statuses, staging, and the run-log store, on the sf0.001 tables."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import control, loads, silver, silver_loads
from strata.session import fresh_lake
from strata.sources import catalog


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_equals_uninterrupted_silver(spark, sf0001):
    lake = loads.run_with_restart(spark, sf0001, dt.date(2026, 2, 10), dt.date(2026, 3, 31))
    for spec in catalog.SQL_SOURCES:
        restarted = lake.table(spec)
        expected = silver.silver_table(spark, sf0001, spec)
        assert restarted.columns == expected.columns
        assert sorted_rows(restarted) == sorted_rows(expected), spec.source_name


def test_rerun_of_a_loaded_date_changes_nothing(spark, sf0001):
    lake = loads.SilverLake(spark, fresh_lake(spark, "rerun"))
    only = (catalog.ORDER_HEADER.source_name,)
    loads.run_loads(spark, sf0001, lake, dt.date(2026, 2, 1), only=only)
    first = sorted_rows(lake.table(catalog.ORDER_HEADER))
    status = loads.run_loads(spark, sf0001, lake, dt.date(2026, 2, 1), only=only).collect()
    assert [r["status"] for r in status] == ["Skipped"]
    assert sorted_rows(lake.table(catalog.ORDER_HEADER)) == first


def test_bronze_to_silver_statuses(spark, sf0001):
    status = {r["table_name"]: r for r in loads.bronze_to_silver(spark, sf0001).collect()}
    assert set(status) == {s.source_name for s in catalog.SQL_SOURCES}
    for r in status.values():
        assert r["status"] in ("Succeeded", "Skipped")
        if r["status"] == "Succeeded":
            assert "/2026/02/15/" in r["source_file"] and r["rows_read"] >= r["keys_merged"] > 0
        else:
            assert r["source_file"] is None and r["rows_read"] is None


def test_a_source_without_keys_fails_alone(spark, sf0001, tmp_path):
    registry = spark.read.parquet(f"{sf0001}/source_registry.parquet")
    broken = registry.withColumn(
        "PrimaryKeyColumns",
        F.when(F.col("TableName") == "Address", F.lit(None)).otherwise(F.col("PrimaryKeyColumns")),
    )
    root = tmp_path / "tables"
    root.mkdir()
    broken.write.parquet(str(root / "source_registry.parquet"))
    for spec in (catalog.ADDRESS, catalog.PRODUCT_CATEGORY):
        spark.read.parquet(f"{sf0001}/{spec.table}.parquet").write.parquet(str(root / f"{spec.table}.parquet"))
    lake = loads.SilverLake(spark, fresh_lake(spark, "keys"))
    status = {r["table_name"]: r["status"] for r in loads.run_loads(
        spark, str(root), lake, dt.date(2026, 3, 31), only=("Address", "ProductCategory")).collect()}
    assert status == {"Address": "Failed", "ProductCategory": "Succeeded"}


def test_stage_and_close(spark, sf0001):
    staged = loads.stage_load_log(spark, sf0001)
    assert staged.where(F.col("pipeline_status").isNotNull()).count() == 0
    assert staged.where(F.col("job_end_date") < F.col("job_start_date")).count() == 0
    runs = control.close_run(spark, sf0001)
    assert runs.where(F.col("pipeline_name") != "pl_master_ingest").count() == 0


def test_notification_stream_restart_changes_nothing(spark, sf0001):
    from strata.streaming.notifications import notify_runs

    work = fresh_lake(spark, "notify")
    log = f"{sf0001}/load_history.parquet"
    first = sorted_rows(notify_runs(spark, log, work))
    second = sorted_rows(notify_runs(spark, log, work))
    assert first == second and len(first) > 0


def test_a_later_file_of_a_loaded_day_is_merged(spark, sf0001):
    spec, day = catalog.PRODUCT_CATEGORY, dt.date(2026, 1, 1)
    landed = spark.read.parquet(f"{sf0001}/{spec.table}.parquet").where(F.col("source_file").contains("/2026/01/01/"))
    lake = loads.SilverLake(spark, fresh_lake(spark, "same_day"))
    assert loads.load_source(spark, sf0001, lake, spec, day, landed=landed).status == "Succeeded"
    # A second file of the same day, made up for the test, with one renamed category.
    later = landed.limit(1).withColumn("Name", F.lit("Renamed")).withColumn(
        "source_file", F.lit("bronze/SalesLT/ProductCategory/2026/01/01/ProductCategory_2026-01-01_23-59-59.parquet")
    ).withColumn("ModifiedDate", F.lit(dt.datetime(2026, 1, 1, 23, 0)))
    result = loads.load_source(spark, sf0001, lake, spec, day, landed=landed.unionByName(later))
    assert result.status == "Succeeded" and result.rows_read == 1
    assert lake.table(spec).where("pc_Name = 'Renamed'").count() == 1


def test_malformed_names_are_reported_without_a_batch(spark, sf0001):
    spec = catalog.PRODUCT_CATEGORY
    # A file name without a time, made up for the test.
    name = "bronze/SalesLT/ProductCategory/2026/01/05/ProductCategory_2026-01-05.parquet"
    landed = spark.read.parquet(f"{sf0001}/{spec.table}.parquet").limit(3).withColumn("source_file", F.lit(name))
    lake = loads.SilverLake(spark, fresh_lake(spark, "malformed"))
    assert loads.load_source(spark, sf0001, lake, spec, dt.date(2026, 3, 31), landed=landed).status == "Skipped"
    reported = spark.read.parquet(f"{lake.path}/malformed/{spec.source_name}")
    assert [r["source_file"] for r in reported.collect()] == [name]


def test_daily_run_with_a_broken_source_closes_as_failed(spark, sf0001, monkeypatch):
    real = loads.land_batch

    def breaks(extract, path, zone, schema, source, ts):
        if source == broken:
            raise OSError("landing folder is full")
        return real(extract, path, zone, schema, source, ts)

    healthy = loads.daily_load_run(spark, sf0001).where("table_name IS NOT NULL").collect()
    broken = healthy[0]["table_name"]
    monkeypatch.setattr(loads, "land_batch", breaks)
    rows = loads.daily_load_run(spark, sf0001).collect()
    status = {r["table_name"]: r["table_load_status"] for r in rows if r["table_name"]}
    assert status == {r["table_name"]: "Failed" if r["table_name"] == broken else "Succeeded" for r in healthy}
    assert {r["pipeline_status"] for r in rows} == {"Failed"}


def test_table_job_writes_profiles_and_table(spark, sf0001):
    got = silver_loads.silver_product(spark, sf0001)
    assert sorted_rows(got) == sorted_rows(silver.silver_product(spark, sf0001))
    folder = got.inputFiles()[0].split("/silver/Product/")[0]
    assert spark.read.parquet(f"{folder}/ProfileStats").count() > 0


def test_a_one_day_load_leaves_other_buckets_alone(spark, sf0001):
    spec = catalog.ORDER_HEADER
    lake = loads.SilverLake(spark, fresh_lake(spark, "buckets"), rows_per_bucket=5)
    loads.load_source(spark, sf0001, lake, spec, dt.date(2026, 1, 31))
    before = lake.current(spec.source_name)[1]
    assert len(before) > 10
    for day in range(1, 29):
        if loads.load_source(spark, sf0001, lake, spec, dt.date(2026, 2, day)).status == "Succeeded":
            break
    after = lake.current(spec.source_name)[1]
    kept = [b for b in before if after[b] == before[b]]
    assert 0 < len(kept) < len(before)
    expected = silver.silver_table(spark, sf0001, spec, end=dt.date(2026, 2, day))
    assert lake.table(spec).columns == expected.columns
    assert sorted_rows(lake.table(spec)) == sorted_rows(expected)


def test_a_large_bucket_is_written_by_several_tasks(spark, sf0001):
    spec = catalog.ORDER_DETAIL
    cleaned = silver.batch_rows(spark, sf0001, spec)
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        lake = loads.SilverLake(spark, fresh_lake(spark, "large_buckets"), rows_per_bucket=cleaned.count() // 2 + 1)
        version, buckets, written = lake.merge(spec, cleaned, cleaned.count())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    stored = spark.read.parquet(version)
    files = stored.groupBy("key_bucket").agg(F.count_distinct("_metadata.file_path").alias("n")).collect()
    assert buckets == 2 and written == [0, 1] and all(f.n > 1 for f in files)
    assert sorted_rows(stored.drop("key_bucket")) == sorted_rows(silver.silver_table(spark, sf0001, spec))
