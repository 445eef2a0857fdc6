"""Streams of landed files: silver from every file, and daily totals that follow new versions of orders."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions import files
from strata.sources import catalog
from strata.streaming import daily_sales, landing as landed_files
from strata.streaming.daily_sales import read_totals, update_totals
from strata.streaming.landing import lay_out
from strata.streaming.pending import pending_batches_stream


def test_stream_equals_all_files_applied_in_order(spark, sf0001):
    root = sf0001
    spec = catalog.ORDER_DETAIL
    streamed = pending_batches_stream(spark, root)
    # Brute force: per key, the row of the last well-named file holding it
    # (greatest ModifiedDate inside that file), created at the first file.
    rows = spark.read.parquet(f"{root}/{spec.table}.parquet")
    stamped = rows.withColumn("batch_ts", files.batch_timestamp(F.col("source_file"))).where("batch_ts IS NOT NULL")
    key = Window.partitionBy("SalesOrderID", "SalesOrderDetailID")
    ranked = stamped.withColumn(
        "rn", F.row_number().over(key.orderBy(F.col("batch_ts").desc(), F.col("ModifiedDate").desc()))
    ).withColumn("first_ts", F.min("batch_ts").over(key))
    expected = ranked.where("rn = 1").select(
        F.col("SalesOrderID").alias("sod_SalesOrderID"),
        F.col("SalesOrderDetailID").alias("sod_SalesOrderDetailID"),
        F.col("ModifiedDate").alias("sod_ModifiedDate"),
        F.col("first_ts").alias("created_date"),
        F.col("batch_ts").alias("last_updated_date"),
    )
    cols = expected.columns
    assert sorted(streamed.select(*cols).collect()) == sorted(expected.collect())


def test_daily_totals_follow_the_newest_version_of_an_order(spark, tmp_path):
    landing, totals, checkpoint = f"{tmp_path}/in", f"{tmp_path}/totals", f"{tmp_path}/checkpoint"
    schema = "SalesOrderID long, ModifiedDate timestamp, TotalDue decimal(19,4), OrderDate timestamp, source_file string"
    day = lambda n, hour=0: dt.datetime(2026, 1, n, hour)

    def arrive(*rows):
        frame = spark.createDataFrame([(i, m, None if due is None else Decimal(due), o, f) for i, m, due, o, f in rows], schema)
        lay_out(frame, landing)
        update_totals(spark, landing, frame.schema, totals, checkpoint)
        return {r.order_date and r.order_date.day: (r.orders, None if r.total_due is None else float(r.total_due)) for r in read_totals(spark, totals).collect()}

    assert arrive((1, day(5), 10, day(1), "a"), (2, day(5), 7, day(1, 23), "a"), (3, None, None, None, "a")) == {1: (2, 17), None: (1, None)}
    # Order 1 moves to another date, an older version of order 2 comes late, and order 3 gets a date.
    assert arrive((1, day(6), 12, day(2), "b"), (2, day(4), 99, day(3), "b"), (3, day(1), 1, day(3), "c")) == {1: (1, 7), 2: (1, 12), 3: (1, 1)}
    # Of two rows modified at the same time the greater total counts; a repeat changes nothing.
    assert arrive((1, day(6), 15, day(2), "d"), (1, day(6), 12, day(2), "d"), (2, day(5), 7, day(1, 23), "d")) == {1: (1, 7), 2: (1, 15), 3: (1, 1)}
    update_totals(spark, landing, spark.createDataFrame([], schema).schema, totals, checkpoint)  # nothing new
    assert read_totals(spark, totals).count() == 3


def test_daily_totals_over_many_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily_sales, "FULL_EVERY", 2)
    schema = "SalesOrderID long, ModifiedDate timestamp, TotalDue decimal(19,4), OrderDate timestamp, source_file string"
    for n in range(1, 6):  # order 1 moves on by a day each time; order 2 comes once
        moved = [(1, dt.datetime(2026, 1, n), Decimal(n), dt.datetime(2026, 1, n), f"f{n}")]
        frame = spark.createDataFrame(moved + [(2, dt.datetime(2026, 1, 1), Decimal(50), dt.datetime(2026, 1, 9), "f1")] * (n == 1), schema)
        lay_out(frame, f"{tmp_path}/in")
        update_totals(spark, f"{tmp_path}/in", frame.schema, f"{tmp_path}/totals", f"{tmp_path}/checkpoint")
    totals = {r.order_date.day: (r.orders, int(r.total_due)) for r in read_totals(spark, f"{tmp_path}/totals").collect()}
    assert totals == {5: (1, 5), 9: (1, 50)}
    last = spark.read.parquet(f"{tmp_path}/totals-versions").where("epoch = 3")
    assert [r.SalesOrderID for r in last.collect()] == [1]  # between full folders, changed orders only


def test_replay_reads_folder_dates_once_per_file(spark, monkeypatch):
    path = "bronze/S/T/2026/01/{0:02d}/T_2026-01-{0:02d}_00-00-00.parquet"
    rows = spark.createDataFrame([(n, path.format(n)) for n in (1, 2, 3)] + [(4, "no date")], "n int, source_file string")
    waves = []
    monkeypatch.setattr(landed_files, "lay_out", lambda wave, folder: waves.append(wave))
    landed_files.replay(rows, "unused", lambda: None, dt.date(2026, 1, 3))
    assert [sorted(r.n for r in wave.collect()) for wave in waves] == [[1, 2], [3, 4]]
    assert not any("date" in wave._jdf.queryExecution().analyzed().toString().replace("no date", "").lower() for wave in waves)
