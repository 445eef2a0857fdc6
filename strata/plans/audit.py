"""Jobs that look back over all loads: versions of every key, keys that never arrived, rows that came late."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import infer, inventory, merge, watermarks
from strata.plans import bronze, silver
from strata.session import apply_job_conf, fresh_lake
from strata.sources import catalog
from strata.sources.catalog import SourceSpec
from strata.sources.tables import read_table

EVERY_SOURCE = (*catalog.SALES_SOURCES, catalog.CUSTOMER_DEMO)


def source_history(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    """Versions of every key of a source over its daily batches; a new value of its order column opens one."""
    cleaned = silver.batch_rows(spark, root, spec).drop("load_date")
    return merge.change_history(cleaned, spec.prefixed_keys, load_ts="batch_ts", changed=spec.prefix + spec.order_column)


def key_history(spark: SparkSession, root: str) -> DataFrame:
    """Write one history table per silver table, with its typed columns, and return all of them in one form.

    The returned rows have the key as text joined by '|' and the row's values as
    an array of text in table order. Current versions hold what silver holds.
    """
    apply_job_conf(spark)
    lake = fresh_lake(spark, "key_history")

    def stored(spec: SourceSpec) -> DataFrame:
        history = source_history(spark, root, spec)
        history.write.parquet(f"{lake}/history/{spec.source_name}")
        history = spark.read.schema(history.schema).parquet(f"{lake}/history/{spec.source_name}")
        data = [c for c in history.columns if c not in ("version", "valid_from", "valid_to", "is_current")]
        return history.select(
            F.lit(spec.source_name).alias("source_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in spec.prefixed_keys]).alias("key_text"),
            "version", "valid_from", "valid_to", "is_current",
            F.col(spec.prefix + spec.order_column).alias("modified_date"),
            F.array(*[F.col(c).cast("string") for c in data]).alias("row_values"),
        )

    with ThreadPoolExecutor(max_workers=8) as pool:
        return reduce(DataFrame.unionByName, pool.map(stored, EVERY_SOURCE))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Follow every key from the landed files to silver; lost keys came only in files that the loads pass over.

    Landed rows and silver rows are brought together by key in one aggregation
    over all sources. Rows that can't be loaded (no full key, or text that
    doesn't fit its type) count as landed rows without a key.
    """
    apply_job_conf(spark)
    key = lambda names: F.to_json(F.array(*[F.col(k).cast("string") for k in names]))
    frames = []
    for spec in EVERY_SOURCE:
        rows = read_table(spark, root, spec.table)
        if spec.is_text:
            rows = infer.accepted_rows(silver.checked_csv_rows(rows, silver.csv_types(spark, root, spec), spec))
        landed = rows.where(silver.has_keys(spec)).select(key(spec.keys).alias("k"), F.lit(True).alias("landed"), F.lit(False).alias("stored"))
        held = silver.silver_table(spark, root, spec).select(key(spec.prefixed_keys).alias("k"), F.lit(False).alias("landed"), F.lit(True).alias("stored"))
        frames.append(landed.unionByName(held).withColumn("source_name", F.lit(spec.source_name)))
    per_key = reduce(DataFrame.unionByName, frames).groupBy("source_name", "k").agg(F.bool_or("landed").alias("landed"), F.bool_or("stored").alias("stored"))
    keys = per_key.groupBy("source_name").agg(
        F.count_if("landed").alias("landed_keys"), F.count_if("stored").alias("silver_keys"), F.count_if(F.col("landed") & ~F.col("stored")).alias("lost_keys")
    )
    files = bronze.landed_inventory(spark, root, EVERY_SOURCE)
    daily = inventory.daily_batches(files).groupBy("source_name").agg(F.count("*").alias("loaded_files"), F.sum("row_count").alias("loaded_rows"))
    landed_files = files.groupBy("source_name").agg(F.count("*").alias("landed_files"), F.sum("row_count").alias("landed_rows"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return landed_files.join(daily, "source_name", "left").join(keys, "source_name", "left").select(
        "source_name", "landed_files", "landed_rows", *map(zero, ("loaded_files", "loaded_rows", "landed_keys", "silver_keys", "lost_keys"))
    )


def late_rows_recovered(spark: SparkSession, root: str, windows: tuple[int, ...] = (1, 3, 7, 14, 30)) -> DataFrame:
    """Late rows of each sales table, and how many of them extracts would take that look back some days before their mark."""
    apply_job_conf(spark)
    rows = reduce(DataFrame.unionByName, [
        read_table(spark, root, spec.table).select(F.lit(spec.table).alias("table_name"), "source_file", F.col(spec.order_column).alias("ModifiedDate"))
        for spec in catalog.SALES_SOURCES
    ])
    files = bronze.landed_inventory(spark, root, catalog.SALES_SOURCES).where(F.col("batch_ts").isNotNull())
    marks = watermarks.marks_before(rows, files.select("table_name", "source_file", "batch_ts"), partition=["table_name"])
    return watermarks.recovered_by_window(rows, marks, list(windows), "table_name")
