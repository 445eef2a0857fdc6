"""Rules of the operators on small frames built here, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import files
from strata.functions.columns import table_prefix, truncated_seconds_between
from strata.operators import cleanse, control, infer, inventory, merge, profile

T0 = dt.datetime(2026, 1, 1, 6, 0, 0)
T1 = dt.datetime(2026, 1, 2, 6, 0, 0)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@pytest.mark.parametrize(
    "values, expected",
    [
        (["1", " -2 ", None], "int"),
        (["007"], "int"),
        (["1", "2.5"], "decimal(18,2)"),
        (["0.12345"], "decimal(18,5)"),
        (["3000000000"], "bigint"),
        (["123456789012345678", "0.5"], "decimal(20,2)"),
        (["2024-01-02", "2024-01-02 03:04:05"], "timestamp"),
        (["2024-13-45"], "timestamp"),
        (["2024-01-02T03:04:05"], "string"),
        (["1e3"], "string"),
        ([".5"], "string"),
        ([""], "string"),
        (["+1"], "string"),
        ([None, None], "string"),
        (["1" * 40], "string"),
    ],
)
def test_inference(spark, values, expected):
    got = infer.collect_types(infer.infer_types(one_column(spark, values)))
    assert got == {"v": expected}


def test_cast_quarantines_invalid_dates_and_blank_keys(spark):
    df = spark.createDataFrame(
        [("1", "2024-01-02"), ("2", "1980-13-45"), ("  ", "2024-01-02"), ("3", "2024-01-02   03:04:05"), ("4", None)],
        "k string, d string",
    )
    checked = infer.cast_with_check(df, {"k": "int", "d": "timestamp"}, key_columns=("k",))
    good = {r["k"]: r["d"] for r in infer.accepted_rows(checked).collect()}
    bad = {r["k"]: r["bad_column"] for r in infer.quarantined_rows(checked).collect()}
    assert good == {1: dt.datetime(2024, 1, 2), 3: dt.datetime(2024, 1, 2, 3, 4, 5), 4: None}
    assert bad == {"2": "d", "  ": "k"}
    assert len(good) + len(bad) == df.count()


def test_prefix_rules(spark):
    assert table_prefix("SalesOrderHeader") == "soh_"
    with pytest.raises(ValueError):
        table_prefix("orders")
    df = spark.createDataFrame([(1, 2)], "x int, c_x int")
    assert cleanse.prefix_columns(df, "Customer").columns == ["c_x", "c_c_x"]
    with pytest.raises(ValueError):
        cleanse.prefix_map(["a", "a"], "p_")
    with pytest.raises(ValueError):
        cleanse.prefix_columns(df, prefix="")


def test_fill_defaults_and_residuals(spark):
    schema = ("s string, i int, sm smallint, d decimal(10,2), dd date, ntz timestamp_ntz, "
              "dbl double, b boolean, pp decimal(2,2)")
    df = spark.createDataFrame([(None,) * 9, ("", 1, 1, Decimal("1.00"), dt.date(2020, 1, 1), None, float("nan"), True, None)], schema)
    filled = cleanse.fill_nulls(df)
    row = filled.collect()[0].asDict()
    assert row["s"] == "NA" and row["i"] == -1 and row["sm"] == -1 and row["d"] == Decimal("-1.00")
    assert row["dd"] == dt.date(1900, 1, 1) and row["ntz"] == dt.datetime(1900, 1, 1)
    assert row["dbl"] is None and row["b"] is None and row["pp"] is None
    assert filled.collect()[1]["s"] == ""
    # NaN is a value, not NULL, and stays; compare by text since NaN != NaN.
    assert str(cleanse.fill_nulls(filled).collect()) == str(filled.collect())
    residual = {r["column_name"]: r["null_count"] for r in cleanse.residual_nulls(df).collect()}
    assert residual == {"dbl": 1, "b": 1, "pp": 2}


def target_and_batch(spark):
    target = spark.createDataFrame(
        [(1, "a", "u", T0, "u", T0), (2, "b", "u", T0, "u", T0)],
        "k int, v string, created_by string, created_date timestamp, last_updated_by string, last_updated_date timestamp",
    )
    batch = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    return target, batch


def test_upsert_cases(spark):
    target, batch = target_and_batch(spark)
    out = {r["k"]: r for r in merge.upsert(target, batch, ["k"], T1, "etl").collect()}
    assert (out[1]["v"], out[1]["created_date"], out[1]["last_updated_date"]) == ("a", T0, T0)
    assert (out[2]["v"], out[2]["created_date"], out[2]["last_updated_date"]) == (None, T0, T1)
    assert out[2]["created_by"] == "u" and out[2]["last_updated_by"] == "etl"
    assert (out[3]["v"], out[3]["created_date"], out[3]["last_updated_date"]) == ("c", T1, T1)


def test_upsert_is_idempotent_and_rejects_duplicates(spark):
    target, batch = target_and_batch(spark)
    once = merge.upsert(target, batch, ["k"], T1, "etl")
    twice = merge.upsert(once, batch, ["k"], T1, "etl")
    assert sorted(once.collect()) == sorted(twice.collect())
    dup = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(ValueError):
        merge.upsert(target, dup, ["k"], T1, "etl")


def test_merge_of_many_batches_equals_one_by_one(spark):
    rows = [(1, "a", T0), (2, "b", T0), (2, "c", T1), (3, "d", T1), (1, "e", T1), (1, "f", T1)]
    batches = spark.createDataFrame(rows, "k int, v string, ts timestamp").withColumn("m", F.col("v"))
    all_at_once = merge.merge_batches(None, batches, ["k"], load_ts="ts", order_by=["m"], user="etl")
    first = merge.merge_batches(None, batches.where(F.col("ts") == T0), ["k"], load_ts="ts", order_by=["m"], user="etl")
    second = merge.merge_batches(first, batches.where(F.col("ts") == T1), ["k"], load_ts="ts", order_by=["m"], user="etl")
    assert sorted(all_at_once.collect()) == sorted(second.collect())
    got = {r["k"]: (r["v"], r["created_date"], r["last_updated_date"]) for r in all_at_once.collect()}
    assert got == {1: ("f", T0, T1), 2: ("c", T0, T1), 3: ("d", T1, T1)}


def test_profile_numeric_temporal_and_text(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 1), "b"), (2, dt.datetime(2024, 1, 1, 5), "a"), (3, None, None), (None, None, "a")],
        "n int, t timestamp, s string",
    )
    for exact in (True, False):
        got = {r["column_name"]: r for r in profile.profile(df, exact=exact).collect()}
        n, t, s = got["n"], got["t"], got["s"]
        assert (n["min_value"], n["max_value"], n["distinct_count"], n["null_count"]) == ("1.0", "3.0", 3, 1)
        assert (n["std_dev"], n["mean_value"], n["sum_value"]) == (1.0, 2.0, 6.0)
        assert (t["min_value"], t["max_value"], t["distinct_count"], t["null_count"]) == ("2024-01-01", "2024-01-01", 1, 2)
        assert (s["min_value"], s["max_value"], s["distinct_count"], s["std_dev"]) == ("a", "b", 2, None)


def test_profile_only_text_columns(spark):
    df = spark.createDataFrame([("x",), (None,)], "s string")
    row = profile.profile(df).collect()[0]
    assert row["mean_value"] is None and row["distinct_count"] == 1


def test_batch_names_and_latest_batch(spark):
    paths = [
        "bronze/SalesLT/T/2024/01/02/T_2024-01-02_03-00-00.parquet",
        "bronze/SalesLT/T/2024/01/02/T_2024-01-02_09-00-00.parquet",
        "bronze/SalesLT/T/2024/01/02/junk.parquet",
        "bronze/SalesLT/T/2024/01/02/T_2024-01-02.parquet",
        "bronze/SalesLT/T/2024/01/02/T_2024-01-02_09-00-00(1).parquet",
        "bronze/SalesLT/T/2024/01/02/T_2024-01-02T09-00-00.parquet",
        "bronze/SalesLT/T/2024/01/03/T_2024-13-03_09-00-00.parquet",
    ]
    landed = spark.createDataFrame([(p,) for p in paths], "source_file string")
    inv = inventory.file_inventory(landed)
    latest = inventory.daily_batches(inv).collect()
    assert [(r["load_date"], r["source_file"]) for r in latest] == [(dt.date(2024, 1, 2), paths[1])]
    malformed = {r["source_file"] for r in inventory.malformed_files(inv).collect()}
    assert malformed == set(paths[2:])
    stamp = landed.select(files.batch_timestamp(F.col("source_file")).alias("ts")).collect()[0]["ts"]
    assert stamp == dt.datetime(2024, 1, 2, 3)


LOG_SCHEMA = control.RUN_LOG_SCHEMA


def log_row(group, status, end, table="t", file=None, name="pl_copy_sql_table", pstatus=None, start=None):
    start = start or (end - dt.timedelta(minutes=5) if end else T0)
    return ("adf", name, group, f"{group}-{table}", "Schedule", start, "SQL", "db", "s", table, file,
            None, None, 1, 1, 1, 1, status, end, 1, pstatus)


def test_due_sources_boundaries(spark):
    now = dt.datetime(2026, 3, 31, 12)
    registry = spark.createDataFrame(
        [("db", "s", t, None, "SQL", "k", "m", None) for t in ["never", "failed", "h25", "h24", "h1"]]
        + [("db", "s", "lower", None, "sql", "k", "m", None)],
        ", ".join(f"{c} string" for c in control.REGISTRY_COLUMNS),
    )
    log = spark.createDataFrame(
        [
            log_row("g", "Failed", now - dt.timedelta(hours=30), table="failed"),
            log_row("g", "Succeeded", now - dt.timedelta(hours=25), table="h25"),
            log_row("g", "Succeeded", now - dt.timedelta(hours=24), table="h24"),
            log_row("g", "Succeeded", now - dt.timedelta(hours=1), table="h1"),
        ],
        LOG_SCHEMA,
    )
    due = {r["TableName"] for r in control.due_sources(registry, log, now, "SQL").collect()}
    assert due == {"never", "failed", "h25"}


def test_registry_join_treats_null_and_empty_alike(spark):
    registry = spark.createDataFrame([("db", "s", "t", None, "SQL", "k", "m", None)],
                                     ", ".join(f"{c} string" for c in control.REGISTRY_COLUMNS))
    log = spark.createDataFrame([log_row("g", "Succeeded", T1, file="")], LOG_SCHEMA)
    joined = control.registry_log_join(registry, control.last_successful_load(log)).collect()
    assert len(joined) == 1 and joined[0]["max_job_end_date"] == T1


def test_load_strategy_table(spark):
    cols = ", ".join(f"{c} string" for c in control.REGISTRY_COLUMNS)
    registry = spark.createDataFrame(
        [
            ("db", "s", "a", None, "SQL", "k", "m", None),
            ("db", "s", "b", "", "SQL", "k", "m", "2026-01-01"),
            (None, "f", None, "new.csv", "File", "k", "m", None),
            (None, "f", None, "seen.csv", "File", "k", "m", None),
        ],
        cols,
    )
    log = spark.createDataFrame([log_row("g", "Failed", T1, table=None, file="seen.csv")], LOG_SCHEMA)
    got = {(r["TableName"] or r["FileName"]): (r["acquisition_strategy"], r["merge_strategy"])
           for r in control.load_strategy(registry, log).collect()}
    assert got == {
        "a": ("Full Load", "Truncate & Load"),
        "b": ("Incremental Load", "PK-Based Upsert"),
        "new.csv": ("Full Load", "Truncate & Load"),
        "seen.csv": ("Incremental Load", "PK-Based Upsert"),
    }


def test_duration_counts_second_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0, 0, 900000), dt.datetime(2026, 1, 1, 0, 0, 1, 100000)),
         (dt.datetime(2026, 1, 1, 0, 0, 0, 100000), dt.datetime(2026, 1, 1, 0, 0, 0, 900000)),
         (dt.datetime(2026, 1, 1, 0, 0, 5), dt.datetime(2026, 1, 1, 0, 0, 2)),
         (None, dt.datetime(2026, 1, 1))],
        "s timestamp, e timestamp",
    )
    got = [r[0] for r in df.select(truncated_seconds_between(F.col("s"), F.col("e"))).collect()]
    assert got == [1, 0, -3, None]


def test_close_runs_only_staged_runs(spark):
    log = spark.createDataFrame(
        [
            log_row("A", "Succeeded", T0), log_row("A", "Failed", T1, table="u"),
            log_row("B", "Succeeded", T0),
            log_row("C", "Succeeded", T0, pstatus="Succeeded"),
            log_row("C", None, T1, name="pl_master_ingest", pstatus="Succeeded"),
        ],
        LOG_SCHEMA,
    )
    runs = {r["pipeline_group_id"]: r for r in control.run_rows(log).collect()}
    assert set(runs) == {"A", "B"}
    assert runs["A"]["pipeline_status"] == "Failed" and runs["B"]["pipeline_status"] == "Succeeded"
    assert runs["A"]["job_end_date"] == T1 and runs["A"]["table_name"] is None
    promoted = control.promote(log)
    assert promoted.count() == log.count()
    assert promoted.where(F.col("pipeline_status").isNull()).count() == 0


def test_watermark_only_moves_forward(spark):
    cols = ", ".join(f"{c} string" for c in control.REGISTRY_COLUMNS)
    registry = spark.createDataFrame(
        [
            (None, "FileIngest", None, "Demo.csv", "File", "k", "ts", None),
            ("db", "SalesLT", "Old", None, "SQL", "k", "m", "2030-01-01 00:00:00"),
            ("db", "SalesLT", "Behind", None, "SQL", "k", "m", "2020-01-01 00:00:00"),
            ("db", "Other", "Behind", None, "SQL", "k", "m", "2020-01-01 00:00:00"),
            ("db", "SalesLT", "Unknown", None, "SQL", "k", "m", ""),
        ],
        cols,
    )
    marks = spark.createDataFrame(
        [("FileIngest", "Demo", T1), ("SalesLT", "Old", T1), ("SalesLT", "Behind", T1)],
        "schema_name string, source_name string, high_watermark timestamp",
    )
    got = [r["WatermarkValue"] for r in control.advance_watermarks(registry, marks).collect()]
    assert got == ["2026-01-02 06:00:00", "2030-01-01 00:00:00", "2026-01-02 06:00:00", "2020-01-01 00:00:00", ""]


def test_distinct_sample_keeps_smallest_values(spark):
    df = spark.createDataFrame([(f"{i:03d}", "x") for i in range(150)] + [(None, " x")], "a string, b string")
    got = infer.distinct_sample(df, ["a", "b"], 100)
    a = sorted(r["value"] for r in got.where("column_name = 'a'").collect())
    assert a == [f"{i:03d}" for i in range(100)]
    assert sorted(r["value"] for r in got.where("column_name = 'b'").collect()) == [" x", "x"]


def test_merge_keeps_columns_that_only_the_target_has(spark):
    target, batch = target_and_batch(spark)
    target = target.withColumn("note", F.concat(F.lit("note "), F.col("k").cast("string")))
    merged = merge.merge_batches(target, batch.withColumn("ts", F.lit(T1)), ["k"], load_ts="ts", user="etl")
    notes = {r["k"]: r["note"] for r in merged.collect()}
    old = {r["k"] for r in target.collect()}
    assert notes == {k: f"note {k}" if k in old else None for k in notes} and len(notes) > len(old)


def test_declared_sources_append_to_registry(spark):
    first = control.declare_sources(spark, [{"DBName": "db", "SchemaName": "s", "TableName": "A", "SourceType": "SQL",
                                             "PrimaryKeyColumns": "AID", "WatermarkColumn": "ModifiedDate"}])
    both = control.declare_sources(spark, [{"SchemaName": "f", "FileName": "B.csv", "SourceType": "File"}], first)
    rows = {(r["TableName"] or r["FileName"]): r for r in both.collect()}
    assert set(rows) == {"A", "B.csv"} and rows["A"]["WatermarkValue"] is None
    keys = {r["source_name"]: r["key_columns"] for r in control.registry_keys(both).collect()}
    assert keys == {"A": ["a_AID"], "B": None}


def test_unreadable_parquet_files_are_named(spark, tmp_path):
    from strata.sources.tables import landed_file_list, read_landed_parquet, unreadable_files

    good = tmp_path / "landed" / "2026" / "01" / "01"
    spark.createDataFrame([(1, "x")], "k int, v string").coalesce(1).write.parquet(str(good))
    # A made-up corrupt file: bytes that are not Parquet.
    (tmp_path / "landed" / "broken.parquet").write_bytes(b"not a parquet file")
    rows = read_landed_parquet(spark, str(tmp_path / "landed"), schema=None, skip_unreadable=True)
    bad = unreadable_files(landed_file_list(spark, str(tmp_path / "landed")), rows).collect()
    assert rows.count() == 1
    assert [r["source_file"].endswith("broken.parquet") for r in bad] == [True]


def test_approximate_profile_is_close_and_exact_when_small(spark, sf001):
    from strata.plans import quality

    exact = {r["column_name"]: r for r in quality.profile_table(spark, sf001).collect()}
    approx = {r["column_name"]: r for r in quality.profile_table_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        if e["distinct_count"] <= 100:
            assert a["distinct_count"] == e["distinct_count"]
        else:
            assert abs(a["distinct_count"] - e["distinct_count"]) <= 0.1 * e["distinct_count"]
        for field in ("min_value", "max_value", "null_count", "std_dev", "mean_value", "sum_value"):
            assert a[field] == e[field]


def test_current_history_versions_equal_silver(spark, sf001):
    from strata.plans import silver

    history = silver.order_header_history(spark, sf001)
    current = history.where("is_current").drop("valid_to", "is_current", "version", "valid_from")
    table = silver.silver_order_header(spark, sf001)
    data = [c for c in table.columns if c not in ("created_by", "created_date", "last_updated_by", "last_updated_date")]
    assert sorted(current.select(*data).collect()) == sorted(table.select(*data).collect())


def test_audit_columns_for_a_fresh_insert(spark):
    df = cleanse.with_audit_columns(spark.createDataFrame([(1,)], "k int"), "etl", T0)
    assert df.collect()[0].asDict() == {
        "k": 1, "created_by": "etl", "created_date": T0, "last_updated_by": "etl", "last_updated_date": T0,
    }


def test_landed_csv_reads_every_column_as_text(spark, tmp_path):
    from strata.sources.tables import read_landed_csv

    folder = tmp_path / "landing" / "2026" / "01" / "02"
    folder.mkdir(parents=True)
    # Made-up rows for the test, including a padded key and an empty value.
    (folder / "Demo_2026-01-02_03-04-05.csv").write_text("CustomerID,Timestamp\n 007,2026-01-02\n8,\n")
    df = read_landed_csv(spark, str(tmp_path / "landing"), ["CustomerID", "Timestamp"])
    rows = sorted((r["CustomerID"], r["Timestamp"]) for r in df.collect())
    assert rows == [(" 007", "2026-01-02"), ("8", None)]
    assert all(r["source_file"].endswith("Demo_2026-01-02_03-04-05.csv") for r in df.collect())


def test_merge_with_a_new_column(spark):
    target, batch = target_and_batch(spark)
    stamped = batch.withColumn("extra", F.lit("x")).withColumn("ts", F.lit(T1))
    with pytest.raises(ValueError):
        merge.merge_batches(target, stamped, ["k"], load_ts="ts", user="etl")
    full = merge.merge_batches(target, stamped, ["k"], load_ts="ts", user="etl", allow_new_columns=True)
    assert {r["k"]: r["extra"] for r in full.collect()} == {1: None, 2: "x", 3: "x"}
