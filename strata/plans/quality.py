"""Data-quality jobs: NULL counts and fill, type inference, CSV typing and quarantine, profiles, schema drift."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import files
from strata.operators import cleanse, infer, merge, profile
from strata.plans import silver
from strata.session import apply_job_conf, fresh_lake
from strata.sources import catalog
from strata.sources.catalog import SourceSpec
from strata.sources.tables import read_table

PROFILE_OUTPUT = list(profile.PROFILE_COLUMNS)
STORED_PROFILE_SCHEMA = (
    "column_name string, min_value string, max_value string, distinct_count bigint, null_count bigint, "
    "std_dev double, mean_value double, sum_value double, null_count_before_fill bigint, "
    "source_name string, load_date date"
)


def null_counts(spark: SparkSession, root: str, spec: SourceSpec = catalog.ORDER_HEADER) -> DataFrame:
    """NULLs in every column of a raw landed table, over all rows (repeats included)."""
    apply_job_conf(spark)
    return cleanse.null_counts(read_table(spark, root, spec.table))


def fill_nulls(spark: SparkSession, root: str, spec: SourceSpec = catalog.CUSTOMER) -> DataFrame:
    """A raw landed table with NULLs replaced by type defaults; booleans keep NULL."""
    apply_job_conf(spark)
    return cleanse.fill_nulls(read_table(spark, root, spec.table))


def residual_nulls(spark: SparkSession, root: str, spec: SourceSpec = catalog.ORDER_HEADER) -> DataFrame:
    """Columns of a raw landed table that still hold NULLs after the default fill."""
    apply_job_conf(spark)
    return cleanse.residual_nulls(read_table(spark, root, spec.table))


def _csv_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "source_file"]


def infer_types(spark: SparkSession, root: str, spec: SourceSpec = catalog.CUSTOMER_DEMO) -> DataFrame:
    """Inferred type of every text column of the CSV source, from all of its values."""
    apply_job_conf(spark)
    rows = read_table(spark, root, spec.table)
    return infer.infer_types(rows, _csv_columns(rows))


def distinct_sample(spark: SparkSession, root: str, spec: SourceSpec = catalog.CUSTOMER_DEMO) -> DataFrame:
    """Up to 100 smallest distinct values of each text column of the CSV source."""
    apply_job_conf(spark)
    rows = read_table(spark, root, spec.table)
    return infer.distinct_sample(rows, _csv_columns(rows), 100)


def _checked(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    apply_job_conf(spark)
    rows = read_table(spark, root, spec.table)
    types = silver.csv_types(spark, root, spec)
    return silver.checked_csv_rows(rows, types, spec)


def csv_ingest(spark: SparkSession, root: str, spec: SourceSpec = catalog.CUSTOMER_DEMO) -> DataFrame:
    """The CSV source typed by inference; rows that do not cast cleanly are written to the quarantine."""
    checked = _checked(spark, root, spec)
    write_quarantine(infer.quarantined_rows(checked), f"{fresh_lake(spark, 'csv_ingest')}/quarantine/{spec.schema_name}/{spec.source_name}")
    return infer.accepted_rows(checked)


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Write quarantined rows under the folder date of their file (``load_date=yyyy-MM-dd``)."""
    quarantined.withColumn("load_date", files.folder_date(F.col("source_file"))).write.mode(
        "overwrite"
    ).partitionBy("load_date").parquet(path)


def bad_record_quarantine(spark: SparkSession, root: str, spec: SourceSpec = catalog.CUSTOMER_DEMO) -> DataFrame:
    """Rows of the CSV source that lack a key or fail the typed cast, as read, with the failing column.

    The quarantine is written under each row's folder date; the rows are
    returned from what was written.
    """
    bad = infer.quarantined_rows(_checked(spark, root, spec))
    path = f"{fresh_lake(spark, 'quarantine')}/{spec.schema_name}/{spec.source_name}"
    write_quarantine(bad, path)
    # The schema is given: a run without bad rows writes no data files.
    return spark.read.schema(bad.schema).parquet(path).select(*bad.columns)


def profile_table(spark: SparkSession, root: str, spec: SourceSpec = catalog.ORDER_HEADER) -> DataFrame:
    """Exact profile of every column of a silver table (after the NULL fill)."""
    return profile.profile(silver.silver_table(spark, root, spec), exact=True)


def profile_table_approx(spark: SparkSession, root: str, spec: SourceSpec = catalog.ORDER_HEADER) -> DataFrame:
    """The same profile with sketch-based distinct counts, for one pass over very large tables."""
    return profile.profile(silver.silver_table(spark, root, spec), exact=False)


def batch_profiles(spark: SparkSession, root: str, spec: SourceSpec, start=None, end=None,
                   landed: DataFrame | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Profile of each daily batch of ``spec`` as loaded (one row per key, filled, prefixed).

    Grouped by load date in one aggregation, with each column's NULL count
    before the fill beside the statistics. ``chosen`` (source_file,
    load_date) names the batches when the caller already knows them.
    """
    apply_job_conf(spark)
    rows = landed if landed is not None else read_table(spark, root, spec.table)
    if chosen is None:
        chosen = silver.daily_batch_list(rows, start, end)
    picked = silver.inventory.rows_of_files(rows, chosen, carry=("load_date",)).drop("source_file")
    picked = picked.where(silver.has_keys(spec))
    prefixed = cleanse.prefix_columns(picked, prefix=spec.prefix, keep=("load_date",))
    one_per_key = merge.latest_per_key(prefixed, ["load_date", *spec.prefixed_keys], [spec.prefix + spec.order_column])
    data = [c for c in one_per_key.columns if c != "load_date"]

    def fill(df: DataFrame) -> DataFrame:
        return cleanse.fill_nulls(df, skip=tuple(c for c in df.columns if c not in data))

    out = profile.profile_before_fill(one_per_key, fill, group_by=["load_date"], exact=True)
    return out.select(F.lit(spec.source_name).alias("source_name"), "load_date", *PROFILE_OUTPUT, "null_count_before_fill")


def write_profiles(profiles: DataFrame, path: str, source: str | None = None) -> None:
    """Write profiles partitioned by source and date, replacing only the (source, date) partitions written.

    With ``source`` (profiles of that one source) they go to its own
    ``source_name=`` folder, so loads of different sources can write at the
    same time; the folder layout is the same either way.
    """
    spark = profiles.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    if source is not None:
        profiles.drop("source_name").write.mode("overwrite").partitionBy("load_date").parquet(
            f"{path}/source_name={source}"
        )
        return
    profiles.write.mode("overwrite").partitionBy("source_name", "load_date").parquet(path)


def daily_batch_profiles(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Profiles of every daily batch of every SQL source, written one partition per source and date.

    Each source's profiles are computed and written by its own job, the jobs
    running concurrently.
    """
    path = f"{fresh_lake(spark, 'profiles')}/ProfileStats"

    def write(spec: SourceSpec) -> None:
        write_profiles(batch_profiles(spark, root, spec), path, source=spec.source_name)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(write, catalog.SQL_SOURCES))
    # The schema is given, partition columns included: sources without any
    # daily batch write no files.
    stored = spark.read.schema(STORED_PROFILE_SCHEMA).parquet(path)
    return stored.select("source_name", "load_date", *PROFILE_OUTPUT, "null_count_before_fill")


def schema_drift(spark: SparkSession, root: str, spec: SourceSpec = catalog.CUSTOMER_DEMO) -> DataFrame:
    """Column type changes between consecutive daily batches of the CSV source (types inferred per batch)."""
    apply_job_conf(spark)
    rows = read_table(spark, root, spec.table)
    chosen = silver.daily_batch_list(rows)
    picked = silver.inventory.rows_of_files(rows, chosen, carry=("load_date",)).drop("source_file")
    types = infer.infer_types(picked, [c for c in picked.columns if c != "load_date"], group_by=["load_date"])
    return type_changes(types, chosen.select("load_date"))


def type_changes(types: DataFrame, batches: DataFrame) -> DataFrame:
    """Added, dropped and changed columns between consecutive batches.

    ``types`` holds (load_date, column_name, inferred_type); ``batches`` one
    row per batch date (so a batch whose columns all vanished still counts).
    Windows run over batch dates and per-column type rows, both metadata.
    """
    order = Window.orderBy("load_date")
    seq = batches.select("load_date").distinct().select(
        "load_date",
        F.lag("load_date").over(order).alias("prev_batch"),
        F.lead("load_date").over(order).alias("next_batch"),
    )
    per_col = Window.partitionBy("column_name").orderBy("load_date")
    t = types.select(
        "load_date",
        "column_name",
        "inferred_type",
        F.lag("load_date").over(per_col).alias("prev_seen"),
        F.lag("inferred_type").over(per_col).alias("prev_type"),
        F.lead("load_date").over(per_col).alias("next_seen"),
    ).join(F.broadcast(seq), "load_date")
    changed = t.where(
        (F.col("prev_seen") == F.col("prev_batch")) & (F.col("prev_type") != F.col("inferred_type"))
    ).select("load_date", "column_name", F.col("prev_type").alias("old_type"),
             F.col("inferred_type").alias("new_type"), F.lit("changed").alias("change"))
    added = t.where(
        F.col("prev_batch").isNotNull() & (F.col("prev_seen").isNull() | (F.col("prev_seen") != F.col("prev_batch")))
    ).select("load_date", "column_name", F.lit(None).cast("string").alias("old_type"),
             F.col("inferred_type").alias("new_type"), F.lit("added").alias("change"))
    dropped = t.where(
        F.col("next_batch").isNotNull() & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_batch")))
    ).select(F.col("next_batch").alias("load_date"), "column_name", F.col("inferred_type").alias("old_type"),
             F.lit(None).cast("string").alias("new_type"), F.lit("dropped").alias("change"))
    return changed.unionByName(added).unionByName(dropped)
