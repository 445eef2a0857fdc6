"""Profiles over many batches: a store of partial profiles kept current, and jumps between consecutive batches."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import cleanse, inventory, partial_profile, profile
from strata.plans import silver
from strata.session import apply_job_conf, folder_exists, fresh_lake
from strata.sources import catalog
from strata.sources.catalog import SourceSpec
from strata.sources.tables import read_table

# A move of this share of a limit above it is rounding, not a jump.
ROUNDING = 1e-9


def landed_batches(landed: DataFrame, chosen: DataFrame, spec: SourceSpec, carry: tuple[str, ...]) -> DataFrame:
    """Rows of the chosen batches as landed (repeats and NULLs kept), with silver's column names."""
    rows = inventory.rows_of_files(landed, chosen, carry)
    return cleanse.prefix_columns(rows.withColumnRenamed("source_file", "batch_file"), prefix=spec.prefix, keep=(*carry, "batch_file"))


class ProfileStore:
    """Partial profiles of every daily batch, one folder per source and date.

    :meth:`add` profiles only batches that the store doesn't hold yet, so a daily
    run reads one day's rows. A later file of a date that takes the place of the
    stored batch replaces that date's partials.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, path: str, *columns: str) -> DataFrame:
        schema = f"{', '.join(columns)}, batch_file string, {partial_profile.PARTIAL_SCHEMA}"
        if not folder_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def partials(self) -> DataFrame:
        return self._read(self.path, "source_name string", "load_date date")

    def add(self, landed: DataFrame, spec: SourceSpec) -> None:
        """Profile and store the daily batches among ``landed`` that are new to the store."""
        folder = f"{self.path}/source_name={spec.source_name}"
        held = self._read(folder, "load_date date").select(F.col("batch_file").alias("source_file")).distinct()
        pending = silver.daily_batch_list(landed).join(held, "source_file", "left_anti")
        # Paths sort by date, so their range lets the scan skip earlier batches.
        first, last = pending.agg(F.min("source_file"), F.max("source_file")).first()
        if first is None:
            return
        rows = landed_batches(landed.where(F.col("source_file").between(first, last)), pending, spec, ("load_date",))
        partial_profile.partial_profiles(rows, ["load_date", "batch_file"]).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("load_date").parquet(folder)

    def running(self) -> DataFrame:
        """Each source's profile over all batches up to every date, from the stored partials alone."""
        return partial_profile.running_profiles(self.partials(), ["source_name"], "load_date")


def running_profile(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """Store a partial profile of every daily batch of the sales sources and return the running profiles.

    One row per source, date and column, over the rows of all batches up to the
    date as landed: repeats count and NULLs stay.
    """
    apply_job_conf(spark)
    store = ProfileStore(spark, f"{fresh_lake(spark, 'running_profile')}/partials")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda spec: store.add(read_table(spark, root, spec.table), spec), catalog.SALES_SOURCES))
    return store.running()


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns of every daily batch beside the source's previous batch, with jumps in NULLs, distinct values and mean flagged."""
    apply_job_conf(spark)

    def profiled(spec: SourceSpec) -> DataFrame:
        landed = read_table(spark, root, spec.table)
        batches = silver.daily_batch_list(landed)
        rows = landed_batches(landed, batches, spec, ("load_date",)).drop("batch_file")
        stats = profile.profile(rows, group_by=["load_date"])
        return stats.join(batches.select("load_date", "row_count"), "load_date").withColumn("source_name", F.lit(spec.source_name))

    return jumps(reduce(DataFrame.unionByName, map(profiled, catalog.SALES_SOURCES)))


def jumps(profiles: DataFrame, null_rate_limit: float = 0.1, relative_limit: float = 0.5) -> DataFrame:
    """Compare each batch's column profile with the previous batch's; first batches have nothing to compare with.

    The NULL rate jumps by more than ``null_rate_limit``; the distinct count and
    the mean by more than ``relative_limit`` of the previous value's size.
    ``profiles`` has one row per source, date and column.
    """
    in_order = Window.partitionBy("source_name", "column_name").orderBy("load_date")
    measures = {"null_rate": F.col("null_count") / F.col("row_count"), "distinct_count": F.col("distinct_count"), "mean_value": F.col("mean_value")}
    pairs = profiles.select(
        "source_name", "load_date", "column_name", F.lag("load_date").over(in_order).alias("previous_date"),
        *[m.alias(name) for name, m in measures.items()],
        *[F.lag(m).over(in_order).alias(f"previous_{name}") for name, m in measures.items()],
    ).where(F.col("previous_date").isNotNull())

    def jump(name: str, limit) -> Column:
        moved = F.abs(F.col(name) - F.col(f"previous_{name}"))
        return F.coalesce(moved > limit * (1 + ROUNDING), F.lit(False))

    relative = lambda name: F.abs(F.col(f"previous_{name}")) * relative_limit
    return pairs.select(
        "source_name", "load_date", "column_name", "previous_date",
        "null_rate", "previous_null_rate", jump("null_rate", F.lit(null_rate_limit)).alias("null_rate_jump"),
        "distinct_count", "previous_distinct_count", jump("distinct_count", relative("distinct_count")).alias("distinct_count_jump"),
        "mean_value", "previous_mean_value", jump("mean_value", relative("mean_value")).alias("mean_jump"),
    )
