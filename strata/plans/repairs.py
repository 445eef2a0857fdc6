"""Loads of files that the daily loads pass over: every later file of a day, and files that were left behind."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import infer, inventory, merge
from strata.plans import silver
from strata.plans.audit import EVERY_SOURCE
from strata.plans.loads import SilverLake, file_list, load_all
from strata.session import apply_job_conf, fresh_lake
from strata.sources import catalog
from strata.sources.catalog import SourceSpec
from strata.sources.tables import read_table

RERUN_SCHEMA = (
    "source_file string, source_name string, load_date date, run_of_day int, rows_read bigint, keys_updated bigint, keys_inserted bigint, silver_keys bigint"
)
REPAIR_SCHEMA = "source_name string, passed_over_files bigint, keys_inserted bigint, keys_updated bigint, keys_dropped bigint, silver_keys bigint"


def _side_by_side(load: Callable[[SourceSpec], list[tuple]], sources: tuple[SourceSpec, ...]) -> list[tuple]:
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [row for rows in pool.map(load, sources) for row in rows]


def _cleaned(spark: SparkSession, root: str, spec: SourceSpec, rows: DataFrame) -> DataFrame:
    """Rows ready to merge; of a text source, those that fit its types."""
    if spec.is_text:
        rows = infer.accepted_rows(silver.checked_csv_rows(rows, silver.csv_types(spark, root, spec), spec))
    return silver.clean_batch(rows, spec)


def load_every_file(spark: SparkSession, root: str, lake: SilverLake, spec: SourceSpec) -> list[tuple]:
    """Merge every well-named file that isn't in silver yet, and record each; returns what each brought (RERUN_SCHEMA).

    The merge gives the same table for one file at a time and for all at once,
    so waiting files share one. What a file inserted or updated follows from
    the first file that holds a key. A file without loadable rows is recorded
    with zeros.
    """
    landed = read_table(spark, root, spec.table)
    found = file_list(spark, landed).where("batch_ts IS NOT NULL AND load_date IS NOT NULL")
    in_day = Window.partitionBy("load_date").orderBy("batch_ts", "source_file")
    found = found.withColumn("run_of_day", F.row_number().over(in_day)).join(lake.commits(spec.source_name).select("source_file"), "source_file", "left_anti")
    new = found.orderBy("batch_ts", "source_file").collect()  # a row per file
    if not new:
        return []
    numbered = spark.createDataFrame([(f.source_file, f.load_date, f.batch_ts, n) for n, f in enumerate(new)], "source_file string, load_date date, batch_ts timestamp, n int")
    rows = landed.where(F.col("source_file").isin([f.source_file for f in new]))
    cleaned = _cleaned(spark, root, spec, inventory.rows_of_files(rows, numbered))
    keys = spec.prefixed_keys
    before = lake.table(spec)
    held = inventory.rows_of_files(rows, numbered, carry=("n",)).where(silver.has_keys(spec)).select("n", *[F.col(k).alias(p) for k, p in zip(spec.keys, keys)])
    if before is not None:
        held = held.unionByName(before.select(F.lit(-1).alias("n"), *keys))
    outcomes = {r.n: r for r in merge.merge_outcomes(held, keys, batch_col="n").collect()}
    version, buckets, written = lake.merge(spec, cleaned, sum(f.row_count for f in new))
    lake.commit(spec, new, version, None, buckets, written)
    out, total = [], outcomes[-1].inserted if -1 in outcomes else 0
    for n, f in enumerate(new):
        updated, inserted = (outcomes[n].updated, outcomes[n].inserted) if n in outcomes else (0, 0)
        total += inserted
        out.append((f.source_file, spec.source_name, f.load_date, f.run_of_day, f.row_count, updated, inserted, total))
    return out


def same_day_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Load every well-named file of the sales sources into silver, also the later ones of a day; one row per file."""
    apply_job_conf(spark)
    lake = SilverLake(spark, fresh_lake(spark, "same_day_rerun"))
    return spark.createDataFrame(_side_by_side(lambda spec: load_every_file(spark, root, lake, spec), catalog.SALES_SOURCES), RERUN_SCHEMA)


def repair_source(spark: SparkSession, root: str, lake: SilverLake, spec: SourceSpec) -> list[tuple]:
    """Merge the files that no load has taken, whatever their names; returns one row (REPAIR_SCHEMA).

    Per key the newest row by the source's order column counts. It is inserted
    if silver lacks the key and replaces silver's row if it is strictly newer.
    Repaired rows get the load time of the source's last load, so any later load
    still wins over them.
    """
    landed = read_table(spark, root, spec.table)
    commits = lake.commits(spec.source_name)
    passed = file_list(spark, landed).join(commits.select("source_file"), "source_file", "left_anti").collect()  # a row per file
    stored = lake.table(spec)
    if not passed or stored is None:
        return [(spec.source_name, len(passed), 0, 0, 0, stored.count() if stored is not None else 0)]
    keys, order = spec.prefixed_keys, spec.prefix + spec.order_column
    rows = _cleaned(spark, root, spec, landed.where(F.col("source_file").isin([f.source_file for f in passed])))
    newest = merge.latest_per_key(rows, keys, [order])
    held = stored.select(*keys, F.col(order).alias("_stored"), F.lit(True).alias("_held"))
    outcome = F.when(F.col("_held").isNull(), "inserted").when(F.col(order) > F.col("_stored"), "updated").otherwise("dropped")
    judged = newest.join(held, keys, "left").withColumn("_outcome", outcome).drop("_stored", "_held")
    path = f"{lake.path}/repairs/{lake.new_version(spec).rsplit('=', 1)[1]}"
    judged.write.parquet(path)  # stored once for the counts and the merge
    judged = spark.read.schema(judged.schema).parquet(path)
    counts = {r["_outcome"]: r["count"] for r in judged.groupBy("_outcome").count().collect()}
    last = commits.agg(F.max("batch_ts")).first()[0]
    taken = judged.where("_outcome <> 'dropped'").drop("_outcome").withColumn("batch_ts", F.lit(last).cast("timestamp"))
    version, buckets, written = lake.merge(spec, taken, sum(f.row_count for f in passed))
    lake.commit(spec, passed, version, None, buckets, written)
    return [(spec.source_name, len(passed), *(counts.get(k, 0) for k in ("inserted", "updated", "dropped")), lake.table(spec).count())]


def silver_repair(spark: SparkSession, root: str) -> DataFrame:
    """Load every daily batch into silver, then the files passed over; one row per source with what they still brought."""
    apply_job_conf(spark)
    lake = SilverLake(spark, fresh_lake(spark, "silver_repair"))
    load_all(spark, root, lake, EVERY_SOURCE)
    return spark.createDataFrame(_side_by_side(lambda spec: repair_source(spark, root, lake, spec), EVERY_SOURCE), REPAIR_SCHEMA)
