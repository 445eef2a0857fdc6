"""Jobs over the landed (bronze and landing) tables: file inventory, daily batches, watermarks, duplicates.

Every function takes ``(spark, root)``, ``root`` being the folder holding the
landed tables, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleanse, infer, inventory, merge, watermarks
from strata.plans import silver
from strata.session import apply_job_conf
from strata.sources import catalog
from strata.sources.catalog import SourceSpec
from strata.sources.tables import read_table

# The run date of the single-day examples below.
EXAMPLE_DATE = dt.date(2026, 2, 15)
# The day of the first full load, when every source landed a file.
FULL_LOAD_DATE = dt.date(2026, 1, 1)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def landed_inventory(spark: SparkSession, root: str, sources=catalog.ALL_SOURCES) -> DataFrame:
    """One row per landed file of every source, with the table holding it.

    Only ``source_file`` is read from each table; the files of all tables
    are counted by one aggregation.
    """
    apply_job_conf(spark)
    paths = _union([
        read_table(spark, root, s.table).select("source_file", F.lit(s.table).alias("table_name")) for s in sources
    ])
    counts = paths.groupBy("source_file", "table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("source_file", "table_name", *inventory.per_file_columns(), "row_count")


def bronze_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file of every source with its folder date and row count."""
    inv = landed_inventory(spark, root)
    return inv.select("source_file", "table_name", "source_name", "load_date", "file_name", "row_count")


def batch_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Batch time parsed from each landed file name; NULL when the name is malformed."""
    return landed_inventory(spark, root).select("source_file", "source_name", "batch_ts")


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The daily batch of each source and folder date: its newest well-named file."""
    return inventory.daily_batches(landed_inventory(spark, root)).select(
        "source_name", "load_date", "source_file", "batch_ts"
    )


def malformed_batch_names(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose names carry no valid batch time, so loads skip them."""
    return inventory.malformed_files(landed_inventory(spark, root))


def dated_partition_scan(spark: SparkSession, root: str, day: dt.date = FULL_LOAD_DATE,
                         spec: SourceSpec = catalog.ORDER_DETAIL) -> DataFrame:
    """Every row of one day's folder of a source (all files of the day, repeats kept), with load_date."""
    apply_job_conf(spark)
    rows = read_table(spark, root, spec.table)
    return inventory.rows_in_folder(rows, day)


def skip_empty_batch(spark: SparkSession, root: str, day: dt.date = EXAMPLE_DATE) -> DataFrame:
    """Per source with any landed file: Ready with its daily batch of ``day``, or Skipped."""
    inv = landed_inventory(spark, root)
    batches = inventory.daily_batches(inv).where(F.col("load_date") == F.lit(day))
    names = inv.select("source_name").distinct()
    # One row per source and at most one batch per source: both sides are metadata.
    joined = names.join(F.broadcast(batches), "source_name", "left")
    ready = F.col("source_file").isNotNull() & (F.coalesce(F.col("row_count"), F.lit(0)) > 0)
    return joined.select(
        "source_name",
        F.when(ready, F.lit("Ready")).otherwise(F.lit("Skipped")).alias("status"),
        F.when(ready, F.col("source_file")).alias("source_file"),
    )


def _daily_rows(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    rows = read_table(spark, root, spec.table)
    chosen = silver.daily_batch_list(rows)
    return inventory.rows_of_files(rows, chosen)


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Each source's greatest watermark value over the rows of its daily batches."""
    apply_job_conf(spark)
    def mark(rows: DataFrame, spec: SourceSpec) -> DataFrame:
        # Sources without any daily batch give no row.
        return rows.agg(
            F.max(spec.order_column).alias("high_watermark"), F.count(F.lit(1)).alias("_rows")
        ).where(F.col("_rows") > 0).select(
            F.lit(spec.schema_name).alias("schema_name"),
            F.lit(spec.source_name).alias("source_name"),
            "high_watermark",
        )

    # The SQL sources in one plan: one file inventory and one aggregation over
    # the union of their (source_file, ModifiedDate) columns.
    rows = _union([
        read_table(spark, root, spec.table).select(
            F.lit(spec.schema_name).alias("schema_name"),
            F.lit(spec.source_name).alias("source_name"),
            "source_file",
            F.col(spec.order_column).alias("_mark_value"),
        )
        for spec in catalog.SQL_SOURCES
    ])
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    inv = counts.select("source_file", *inventory.per_file_columns(), "row_count")
    picked = inventory.rows_of_files(rows, inventory.daily_batches(inv), carry=())
    sql_marks = picked.groupBy("schema_name", "source_name").agg(F.max("_mark_value").alias("high_watermark"))
    parts = [sql_marks]
    spec = catalog.CUSTOMER_DEMO
    types = silver.csv_types(spark, root, spec)
    accepted = infer.accepted_rows(silver.checked_csv_rows(_daily_rows(spark, root, spec), types, spec))
    return _union(parts + [mark(accepted, spec)])


def watermark_progression(spark: SparkSession, root: str, spec: SourceSpec = catalog.ORDER_HEADER) -> DataFrame:
    """Replay the watermark over the daily batches in date order; late rows per batch."""
    apply_job_conf(spark)
    rows = _daily_rows(spark, root, spec)
    per_batch = rows.groupBy("load_date", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max(spec.order_column).alias("batch_max")
    )
    marks = watermarks.progression(per_batch)
    tagged = rows.join(F.broadcast(marks.select("source_file", "watermark_before")), "source_file")
    late = tagged.groupBy("source_file").agg(
        F.count_if(F.col(spec.order_column) <= F.col("watermark_before")).alias("late_rows")
    )
    return marks.join(late, "source_file").select(
        "load_date", "source_file", "rows", "watermark_before", "watermark_after", "late_rows"
    )


def late_rows_missed(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze file: rows a watermark extract would have missed, and their distinct keys.

    All tables are handled by one plan over their union: each row carries its
    table name, ModifiedDate and its key encoded as one text value, so the
    per-file marks, the join and the counts run once, not once per table.
    """
    apply_job_conf(spark)
    rows = _union([
        read_table(spark, root, spec.table).select(
            F.lit(spec.table).alias("table_name"),
            "source_file",
            F.col(spec.order_column).alias("ModifiedDate"),
            F.to_json(F.struct(*spec.keys)).alias("_key"),
        )
        for spec in catalog.SQL_SOURCES
    ])
    counts = rows.groupBy("table_name", "source_file").agg(F.count(F.lit(1)).alias("row_count"))
    files_ = counts.select("table_name", "source_file", *inventory.per_file_columns()).where(
        F.col("batch_ts").isNotNull()
    ).select("table_name", "source_file", "batch_ts")
    late = watermarks.late_rows_per_file(rows, files_, ["_key"], "ModifiedDate", partition=["table_name"])
    return late.join(files_.select("table_name", "source_file"), "source_file").select(
        "table_name", "source_file", "rows", "late_rows", "late_keys"
    )


def batch_duplicate_keys(spark: SparkSession, root: str, spec: SourceSpec = catalog.ORDER_DETAIL) -> DataFrame:
    """Keys occurring more than once within one extract file: exact repeats vs conflicting versions."""
    apply_job_conf(spark)
    rows = read_table(spark, root, spec.table)
    everything = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    return (
        rows.groupBy("source_file", *spec.keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(everything).alias("distinct_rows"),
            F.max(spec.order_column).alias("latest_modified"),
        )
        .where(F.col("row_count") > 1)
    )


def prefix_columns(spark: SparkSession, root: str) -> DataFrame:
    """Silver name of every landed column: the source's capitals, lower-cased, '_' and the name."""
    rows = []
    for spec in catalog.ALL_SOURCES:
        cols = [c for c in read_table(spark, root, spec.table).columns if c != "source_file"]
        rows += [(spec.source_name, c, p) for c, p in cleanse.prefix_map(cols, spec.prefix)]
    return spark.createDataFrame(rows, "source_name string, column_name string, prefixed_name string")


def merge_outcome_counts(spark: SparkSession, root: str, spec: SourceSpec = catalog.ORDER_HEADER) -> DataFrame:
    """Keys updated, inserted and left untouched by each daily upsert of a source."""
    apply_job_conf(spark)
    rows = _daily_rows(spark, root, spec)
    counts = merge.merge_outcomes(rows.select("load_date", *spec.keys), list(spec.keys))
    batch_files = rows.select("load_date", "source_file").distinct()
    return counts.join(batch_files, "load_date").select("load_date", "source_file", "updated", "inserted", "untouched")


def upsert(spark: SparkSession, root: str, day: dt.date = EXAMPLE_DATE,
           spec: SourceSpec = catalog.ORDER_HEADER) -> DataFrame:
    """Silver as of the day before ``day``, upserted with the daily batch of ``day``."""
    target = silver.silver_table(spark, root, spec, end=day - dt.timedelta(days=1))
    cleaned = silver.batch_rows(spark, root, spec, start=day, end=day).drop("load_date")
    batch = merge.latest_per_key(cleaned, spec.prefixed_keys, ["batch_ts", spec.prefix + spec.order_column])
    return merge.merge_batches(
        target, batch, spec.prefixed_keys, load_ts="batch_ts",
        order_by=[spec.prefix + spec.order_column], user=catalog.USER,
    )
