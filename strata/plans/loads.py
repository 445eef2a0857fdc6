"""Bronze-to-silver load jobs with a commit log: daily loads, catch-up and restart.

The keys of a source are dealt to buckets, and every load writes the buckets
that it changes to a new version folder; a commit log (a Parquet table appended
to by Spark) records which daily batches and buckets each version holds. A load:

1. reads the commit log and the current state of the buckets its keys fall into;
2. merges every pending daily batch into them in one keyed aggregation
   (:mod:`strata.operators.merge`), writing a NEW version folder;
3. appends one commit row per merged date, which makes the version current for
   those buckets. The files of all other buckets stay as they are.

A stop before step 3 leaves an unreferenced version folder and the previous
state current, so a rerun merges the same batches again from the same
starting point: no batch is applied twice or lost. Because the merge is
order-independent and idempotent, catching up many dates at once gives the
same table as loading them one by one.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import control, infer, inventory
from strata.operators.watermarks import parse_mark
from strata.plans import quality, silver
from strata.plans.control import RunLogStore, stage_rows, stand_in_source, store_from_log
from strata.plans.gold import build_gold
from strata.session import apply_job_conf, fresh_lake
from strata.sources import catalog, discovery
from strata.sources.catalog import SourceSpec
from strata.sources.landing import land_batch
from strata.sources.tables import read_table

COMMIT_SCHEMA = (
    "source_name string, schema_name string, load_date date, source_file string, batch_ts timestamp, "
    "version string, key_buckets int, written_buckets array<int>, high_watermark timestamp, committed_at timestamp"
)
#: Rows of a table's first load that make one bucket. A later load rewrites only the buckets that its keys fall into.
ROWS_PER_BUCKET = 5_000_000
STATUS_SCHEMA = (
    "schema_name string, table_name string, status string, source_file string, rows_read bigint, "
    "keys_merged bigint, pipeline_run_id string, job_start_date timestamp, job_end_date timestamp, message string"
)


@dataclass
class LoadResult:
    source_name: str
    status: str
    source_file: str | None = None
    rows_read: int | None = None
    keys_merged: int | None = None
    started: dt.datetime | None = None
    ended: dt.datetime | None = None
    message: str | None = None


class SilverLake:
    """Silver tables, their commit log, batch profiles, quarantine and malformed-name reports under one folder."""

    def __init__(self, spark: SparkSession, path: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_bucket = rows_per_bucket

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(hpath)

    def source_commits_path(self, source: str) -> str:
        # One folder per source, so loads of different sources commit concurrently.
        return f"{self.commits_path}/source_name={source}"

    def commits(self, source: str) -> DataFrame:
        path = self.source_commits_path(source)
        if not self._exists(path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.parquet(path).withColumn("source_name", F.lit(source))

    def current(self, source: str) -> tuple[int | None, dict[int, str]]:
        """(how many buckets the keys of a source are dealt to, the folder that holds each bucket now).

        That is the last committed folder written for the bucket. None and no folders before the first load.
        """
        written = self.commits(source).select("version", "key_buckets", "committed_at", F.explode("written_buckets").alias("bucket"))
        rows = written.groupBy("bucket").agg(F.max_by(F.struct("version", "key_buckets"), "committed_at").alias("r")).select("bucket", "r.*").collect()
        folders = {r.bucket: r.version if r.key_buckets == 1 else f"{r.version}/key_bucket={r.bucket}" for r in rows}
        return (rows[0].key_buckets if rows else None), folders

    def read(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*folders) if folders else None

    def table(self, spec: SourceSpec) -> DataFrame | None:
        """The current silver table; None before the first load."""
        return self.read(list(self.current(spec.source_name)[1].values()))

    def new_version(self, spec: SourceSpec) -> str:
        return f"{self.path}/silver/{spec.source_name}/v={time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"

    def commit(self, spec: SourceSpec, batches: list, version: str, high_watermark: dt.datetime | None, key_buckets: int, written: list[int]) -> None:
        """Make ``version`` current for the buckets written to it, with the greatest watermark value that the load merged."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [
            (spec.source_name, spec.schema_name, b["load_date"], b["source_file"], b["batch_ts"], version, key_buckets, written, high_watermark, now) for b in batches
        ]
        commits = self.spark.createDataFrame(rows, COMMIT_SCHEMA).drop("source_name")
        commits.coalesce(1).write.mode("append").parquet(self.source_commits_path(spec.source_name))

    def merge(self, spec: SourceSpec, cleaned: DataFrame, rows: int, keys: DataFrame | None = None, observe=lambda merged: merged) -> tuple[str, int, list[int]]:
        """Merge cleaned rows into the buckets that their keys fall into, written to a new version folder.

        Returns (version, number of buckets, written buckets), which
        :meth:`commit` makes current. ``rows``: how many there are, which sets
        the buckets of a table's first load. ``keys``: the same rows without
        observations, which may run only once. ``observe`` may observe the result.
        """
        buckets, folders = self.current(spec.source_name)
        buckets = buckets or max(1, -(-rows // self.rows_per_bucket))
        bucket = F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in spec.prefixed_keys]), F.lit(buckets)).cast("int")
        written = [0] if buckets == 1 else sorted(r[0] for r in (cleaned if keys is None else keys).select(bucket).distinct().collect())
        target = self.read([folders[b] for b in written if b in folders])
        merged = observe(silver.merge_into(target, cleaned, spec))
        version = self.new_version(spec)
        if buckets == 1:
            merged.write.parquet(version)
        else:
            # Rebalanced, not repartitioned: a bucket of many rows is written by several tasks.
            merged.withColumn("key_bucket", bucket).hint("rebalance", F.col("key_bucket")).write.partitionBy("key_bucket").parquet(version)
        return version, buckets, written

    def watermarks(self) -> DataFrame:
        """(schema_name, source_name, high_watermark) of every source with a committed load.

        Marks are stored with the commit itself, so a load that failed or
        stopped before it has moved none.
        """
        if not self._exists(self.commits_path):
            return self.spark.createDataFrame([], "schema_name string, source_name string, high_watermark timestamp")
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        return commits.groupBy("schema_name", "source_name").agg(F.max("high_watermark").alias("high_watermark"))


def pending_batches(inventory_rows: DataFrame, commits: DataFrame, through: dt.date) -> list:
    """Daily batches up to ``through`` whose file isn't committed yet (one small row each, in date order).

    A day whose batch was loaded becomes pending again when a later file of
    that day arrives.
    """
    batches = inventory.daily_batches(inventory_rows).where(F.col("load_date") <= F.lit(through))
    batches = batches.join(commits.select("source_file"), "source_file", "left_anti")
    return sorted(batches.select("load_date", "source_file", "batch_ts", "row_count").collect(), key=lambda r: r["load_date"])


def file_list(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """The source's file inventory, fetched once and re-served as a local relation.

    One row per landed file: bounded by the extract schedule, not by data
    volume. Daily batches and the malformed-name report are both derived from
    it without scanning the landed rows again.
    """
    inv = inventory.file_inventory(landed)
    return spark.createDataFrame(inv.collect(), inv.schema)


def load_source(
    spark: SparkSession,
    root: str,
    lake: SilverLake,
    spec: SourceSpec,
    through: dt.date,
    *,
    types: dict[str, str] | None = None,
    commit: bool = True,
    landed: DataFrame | None = None,
) -> LoadResult:
    """Merge every pending daily batch of ``spec`` up to ``through`` into its silver table.

    Writes the new silver version, the batch profiles of the merged dates,
    the quarantine of rows that cannot be merged (when there are any) and the
    malformed-name report, then commits. Returns Skipped when nothing is
    pending.
    """
    apply_job_conf(spark)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    landed = landed if landed is not None else read_table(spark, root, spec.table)
    files_ = file_list(spark, landed)
    malformed = inventory.malformed_files(files_).where(F.col("load_date") <= F.lit(through))
    malformed.write.mode("overwrite").partitionBy("load_date").parquet(f"{lake.path}/malformed/{spec.source_name}")
    batches = [b for b in pending_batches(files_, lake.commits(spec.source_name), through) if b["row_count"] > 0]
    if not batches:
        return LoadResult(spec.source_name, "Skipped", started=started, ended=started)
    batch_list = spark.createDataFrame(
        [(b["source_file"], b["load_date"], b["batch_ts"]) for b in batches],
        "source_file string, load_date date, batch_ts timestamp",
    )
    # The names as literals let the scan skip the files loaded before.
    landed = landed.where(F.col("source_file").isin([b["source_file"] for b in batches]))
    picked = inventory.rows_of_files(landed, batch_list)
    if spec.is_text:
        types = types if types is not None else silver.csv_types(spark, root, spec)
        checked = silver.checked_csv_rows(picked, types, spec)
        bad_flag = F.col("bad_column").isNotNull()
        bad = infer.quarantined_rows(checked)
        picked = infer.accepted_rows(checked)
        counted = checked
    else:
        # Rows without a full key cannot be merged; they are set aside, not filled into a sentinel key.
        bad_flag = ~silver.has_keys(spec)
        bad = picked.where(bad_flag).drop("load_date", "batch_ts").withColumn(
            "bad_column", F.lit(",".join(spec.keys))
        )
        counted = picked
    unobserved = picked if spec.is_text else picked.where(~bad_flag)
    obs = Observation(f"load_{spec.source_name}_{uuid.uuid4().hex[:6]}")
    counted = counted.observe(obs, F.count_if(bad_flag).alias("bad_rows"))
    if spec.is_text:
        picked = infer.accepted_rows(counted)
    else:
        picked = counted.where(~bad_flag)
    marks = Observation(f"mark_{spec.source_name}_{uuid.uuid4().hex[:6]}")
    picked = picked.observe(marks, F.max(spec.order_column).alias("high_watermark"))
    cleaned = silver.clean_batch(picked, spec)
    merged_obs = Observation(f"keys_{spec.source_name}_{uuid.uuid4().hex[:6]}")
    last_ts = batches[-1]["batch_ts"]
    version, buckets, written = lake.merge(
        spec, cleaned, sum(b["row_count"] for b in batches), silver.clean_batch(unobserved, spec),
        lambda merged: merged.observe(merged_obs, F.count_if(F.col("last_updated_date") == F.lit(last_ts)).alias("keys_merged")),
    )
    if obs.get["bad_rows"]:
        quality.write_quarantine(bad, f"{lake.path}/quarantine/{spec.schema_name}/{spec.source_name}")
    profiles = quality.batch_profiles(spark, root, spec, landed=landed, chosen=batch_list)
    quality.write_profiles(profiles, f"{lake.path}/ProfileStats", source=spec.source_name)
    if commit:
        lake.commit(spec, batches, version, marks.get["high_watermark"], buckets, written)
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return LoadResult(
        spec.source_name,
        control.SUCCEEDED,
        source_file=batches[-1]["source_file"],
        rows_read=int(batches[-1]["row_count"]),
        keys_merged=int(merged_obs.get["keys_merged"]),
        started=started,
        ended=ended,
    )


def resolve_keys(registry: DataFrame, schema: str) -> dict[str, list[str]]:
    """Unprefixed merge keys per table of ``schema`` from the registry (tables without keys map to [])."""
    name = F.coalesce(F.col("TableName"), F.regexp_replace(F.col("FileName"), r"\.[^.]*$", ""))
    rows = (
        registry.where(F.col("SchemaName") == F.lit(schema))
        .select(name.alias("source_name"), "PrimaryKeyColumns")
        .collect()
    )
    out: dict[str, list[str]] = {}
    for r in rows:
        text = r["PrimaryKeyColumns"] or ""
        out[r["source_name"]] = [k.strip() for k in text.split(",") if k.strip()]
    return out


def run_loads(
    spark: SparkSession,
    root: str,
    lake: SilverLake,
    run_date: dt.date,
    source_type: str = "SQL",
    commit: bool = True,
    only: tuple[str, ...] | None = None,
    parallelism: int = 8,
    registry: DataFrame | None = None,
    sources: tuple[SourceSpec, ...] = catalog.ALL_SOURCES,
) -> DataFrame:
    """Load every source of ``source_type`` up to ``run_date``; one status row per source.

    Schemas are the registry's schemas of that source type; ``sources`` are
    looked for in them. Keys come from the registry; a source without keys
    fails. One source failing does not stop the others.
    """
    apply_job_conf(spark)
    registry = registry if registry is not None else read_table(spark, root, "source_registry")
    schemas = [r["SchemaName"] for r in control.distinct_schemas(registry, source_type).collect()]
    work = []
    for schema in schemas:
        keys = resolve_keys(registry, schema)
        for spec in sources:
            if spec.schema_name == schema and (only is None or spec.source_name in only):
                work.append((schema, spec, keys.get(spec.source_name, [])))

    def one(item) -> tuple:
        schema, spec, declared = item
        run_id = str(uuid.uuid4())
        try:
            if not declared:
                raise ValueError(f"no merge keys for {schema}.{spec.source_name}")
            keyed = replace(spec, keys=tuple(declared))
            result = load_source(spark, root, lake, keyed, run_date, commit=commit)
        except Exception as exc:  # isolate one source's failure from the others
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            result = LoadResult(spec.source_name, control.FAILED, started=now, ended=now,
                                message="".join(traceback.format_exception_only(type(exc), exc)).strip())
        ok = result.status == control.SUCCEEDED
        return (
            schema, spec.source_name, result.status,
            result.source_file if ok else None,
            result.rows_read if ok else None,
            result.keys_merged if ok else None,
            run_id, result.started, result.ended, result.message,
        )

    # Sources are independent (own input, own output folders), so their jobs
    # are submitted concurrently; Spark schedules their tasks on one cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(work) or 1))) as pool:
        results = list(pool.map(one, work))
    return spark.createDataFrame(results, STATUS_SCHEMA)


def bronze_to_silver(spark: SparkSession, root: str, run_date: dt.date = dt.date(2026, 2, 15)) -> DataFrame:
    """Load every SQL source's daily batch of ``run_date`` into its silver table; one status row per source.

    Silver first catches up on all earlier dates (each source one merge),
    then the run date's batches are merged and reported.
    """
    lake = SilverLake(spark, fresh_lake(spark, "bronze_to_silver"))
    run_loads(spark, root, lake, run_date - dt.timedelta(days=1))
    status = run_loads(spark, root, lake, run_date)
    return status.select("schema_name", "table_name", "status", "source_file", "rows_read", "keys_merged")


def load_all(spark: SparkSession, root: str, lake: SilverLake, sources, through: dt.date = dt.date.max, parallelism: int = 8) -> list[LoadResult]:
    """Load each of ``sources`` up to ``through``, side by side; an error stops the job once all have ended."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda spec: load_source(spark, root, lake, spec, through), sources))


def update_watermark(spark: SparkSession, root: str, through: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Registry with each loaded source's watermark advanced to its high-water mark, never back.

    Every source is loaded into silver first, and the marks are those stored
    with the committed loads. The new registry is written to the lake and
    returned from there.
    """
    lake = SilverLake(spark, fresh_lake(spark, "update_watermark"))
    load_all(spark, root, lake, catalog.ALL_SOURCES, through)
    return store_watermarks(read_table(spark, root, "source_registry"), lake)


def store_watermarks(registry: DataFrame, lake: SilverLake) -> DataFrame:
    """Write the registry with the marks of the lake's committed loads to the lake; returns it as stored."""
    path = f"{lake.path}/source_registry-{uuid.uuid4().hex[:8]}"
    control.advance_watermarks(registry, lake.watermarks()).write.parquet(path)
    return lake.spark.read.schema(registry.schema).parquet(path)


def source_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Find every source in the registry and the landed folders, and load those that are ready into silver.

    Nothing about a source is written in code: a folder of landed files and a
    registry row with its keys are enough. Returns one row per source with its
    status.
    """
    apply_job_conf(spark)
    registry = read_table(spark, root, "source_registry")
    landed = discovery.landed_sources(spark, root)
    load_all(spark, root, SilverLake(spark, fresh_lake(spark, "source_discovery")), discovery.ready_sources(landed, registry))
    return discovery.source_status(landed, registry)


def logged_run(spark: SparkSession, root: str, lake: SilverLake, log: RunLogStore, registry: DataFrame, run_date: dt.date, run: dict,
               sources: tuple[SourceSpec, ...] = catalog.SALES_SOURCES) -> tuple[DataFrame, DataFrame]:
    """One daily load of ``sources`` with everything that records it; returns (one row per source, the new registry).

    Sound sources are merged although others fail. Each load, failed or not,
    gets a row in the run log, watermarks follow the committed loads only, and
    the run is closed with its status and a status message.

    Columns: schema_name, source_name, load_status, rows_read, keys_merged,
    watermark (the stored mark after the run), pipeline_status.
    """
    status = run_loads(spark, root, lake, run_date, run["source_type"], registry=registry, sources=sources)
    log.stage(stage_rows(status, control.load_strategy(registry, log.read("history")), run))
    registry = store_watermarks(registry, lake)
    closed = log.close_runs().where(F.col("pipeline_group_id") == F.lit(run["pipeline_group_id"]))
    log.send_messages(closed)
    outcome = closed.select("pipeline_status").first()  # none if every source was skipped
    rows = status.withColumnRenamed("table_name", "source_name").join(lake.watermarks(), ["schema_name", "source_name"], "left")
    return rows.select(
        "schema_name", "source_name", F.col("status").alias("load_status"), "rows_read", "keys_merged",
        F.col("high_watermark").alias("watermark"), F.lit(outcome[0] if outcome else control.SUCCEEDED).alias("pipeline_status"),
    ), registry


def run_with_restart(spark: SparkSession, root: str, stop_date: dt.date, final_date: dt.date) -> SilverLake:
    """Daily loads of every SQL source, stopped part-way and restarted; returns the lake.

    Runs the loads through ``stop_date``, then a run for the next date that
    writes its new versions but stops before committing them, then restarts
    and runs through ``final_date``.
    """
    lake = SilverLake(spark, fresh_lake(spark, "bronze_to_silver_restart"))
    run_loads(spark, root, lake, stop_date)
    run_loads(spark, root, lake, stop_date + dt.timedelta(days=1), commit=False)
    run_loads(spark, root, lake, final_date)
    return lake


def bronze_to_silver_restart(spark: SparkSession, root: str, stop_date: dt.date = dt.date(2026, 2, 10),
                             final_date: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Daily loads stopped part-way and restarted reach the same silver as an uninterrupted run.

    Every SQL source is loaded through the stop and the restart; the
    returned rows are the final order-line silver table.
    """
    return run_with_restart(spark, root, stop_date, final_date).table(catalog.ORDER_DETAIL)


# Run-level constants of the example staging run.
EXAMPLE_RUN = {
    "ADFName": "adf-lake-ingest-01",
    "pipeline_name": "pl_copy_sql_table",
    "pipeline_group_id": "run-2026-02-15",
    "pipeline_trigger_type": "ScheduleTrigger",
    "source_type": "SQL",
    "db_name": "salesdb-core",
}


def batch_counts(spark: SparkSession, root: str, run_date: dt.date, sources=catalog.SQL_SOURCES) -> DataFrame:
    """Per source with a daily batch in ``run_date``'s folder: rows in the batch and distinct keys.

    Columns match the load status table: schema_name, table_name, status,
    source_file, rows_read, keys_merged, pipeline_run_id, job_start_date,
    job_end_date.
    """
    parts = []
    for spec in sources:
        landed = read_table(spark, root, spec.table)
        chosen = silver.daily_batch_list(landed, run_date, run_date)
        rows = inventory.rows_of_files(landed, chosen, carry=("load_date",))
        parts.append(
            rows.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_distinct(*[F.col(k) for k in spec.keys]).alias("keys_merged"),
            ).select(
                F.lit(spec.schema_name).alias("schema_name"),
                F.lit(spec.source_name).alias("table_name"),
                F.lit(control.SUCCEEDED).alias("status"),
                "source_file", "rows_read", "keys_merged",
            )
        )
    counts = reduce(lambda a, b: a.unionByName(b), parts)
    return counts.select(
        "*",
        F.expr("uuid()").alias("pipeline_run_id"),
        F.current_timestamp().alias("job_start_date"),
        F.current_timestamp().alias("job_end_date"),
    )


def stage_load_log(spark: SparkSession, root: str, run_date: dt.date = dt.date(2026, 2, 15),
                   run: dict | None = None) -> DataFrame:
    """Stage one run-log row per source loaded on ``run_date``; the run's status stays open.

    Strategies come from the registry and run log; rows read and keys
    written from the day's batches. The rows are appended to the staging
    table of a run-log store and returned from it.
    """
    apply_job_conf(spark)
    run = run or EXAMPLE_RUN
    registry = read_table(spark, root, "source_registry")
    log = read_table(spark, root, "load_history")
    strategies = control.load_strategy(registry, log)
    staged = stage_rows(batch_counts(spark, root, run_date), strategies, run)
    store = store_from_log(spark, root, "stage_load_log")
    store.stage(staged)
    return store.read("staging").where(F.col("pipeline_group_id") == F.lit(run["pipeline_group_id"]))


def daily_load_run(spark: SparkSession, root: str, run_ts: dt.datetime = dt.datetime(2026, 4, 1, 6, 0, 0),
                   run: dict | None = None) -> DataFrame:
    """The whole daily run; returns the run's rows of the run history (its loads and its run row).

    1. Silver is brought up to date with every landed batch before the run.
    2. Due SQL sources are picked from the registry and the run log.
    3. Each due source is extracted after its stored watermark (the
       operational table is stood in for by the latest version of each key)
       and landed as a new timestamped bronze batch.
    4. The new batches are merged into silver (profiles, quarantine and
       commit included); one run-log row per load is staged.
    5. Watermarks move forward to each loaded batch's high-water mark, only
       after its silver write; the registry is written back.
    6. Gold is rebuilt from the stored silver tables.
    7. The run is closed: staged rows are stamped and promoted, a run row is
       appended, and the run's status message is produced.
    """
    apply_job_conf(spark)
    started_run = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = dict(run or {**EXAMPLE_RUN, "pipeline_group_id": f"run-{run_ts:%Y-%m-%d}"})
    path = fresh_lake(spark, "daily_load_run")
    lake = SilverLake(spark, path)
    registry = read_table(spark, root, "source_registry")
    log = read_table(spark, root, "load_history")

    run_loads(spark, root, lake, run_ts.date() - dt.timedelta(days=1))

    due = control.due_sources(registry, log, run_ts, run["source_type"]).where(
        F.col("DBName") == F.lit(run["db_name"])
    ).select("SchemaName", "TableName", parse_mark(F.col("WatermarkValue")).alias("mark")).collect()
    statuses = []
    for row in due:
        spec = catalog.BY_NAME.get(row["TableName"])
        if spec is None or spec.schema_name != row["SchemaName"]:
            continue
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        mark = F.lit(row["mark"]).cast("timestamp")
        try:
            extract = stand_in_source(spark, root, spec, after=mark)
            landed_rows = land_batch(extract, path, "bronze", spec.schema_name, spec.source_name, run_ts)
            combined = read_table(spark, root, spec.table).unionByName(landed_rows)
            result = load_source(spark, root, lake, spec, run_ts.date(), landed=combined)
        except Exception as exc:  # one source's failure is logged; the others go on
            result = LoadResult(spec.source_name, control.FAILED, message="".join(traceback.format_exception_only(exc)).strip())
        ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        statuses.append((spec.schema_name, spec.source_name, result.status, result.source_file,
                         result.rows_read, result.keys_merged, str(uuid.uuid4()), started, ended, result.message))

    status = spark.createDataFrame(statuses, STATUS_SCHEMA)
    store = store_from_log(spark, root, "daily_load_run_log")
    store.stage(stage_rows(status, control.load_strategy(registry, log), run))

    extracted = spark.createDataFrame([(r[0], r[1]) for r in statuses if r[2] == control.SUCCEEDED], "schema_name string, source_name string")
    marks = lake.watermarks().join(extracted, ["schema_name", "source_name"], "left_semi")
    control.advance_watermarks(registry, marks).write.mode("overwrite").parquet(f"{path}/source_registry")

    silver_tables = {spec.source_name: lake.table(spec) for spec in catalog.SQL_SOURCES}
    if all(df is not None for df in silver_tables.values()):
        build_gold(spark, silver_tables, f"{path}/gold", database="gold")

    closed = store.close_runs().where(F.col("pipeline_group_id") == F.lit(run["pipeline_group_id"]))
    if closed.limit(1).count() == 0:
        # Nothing was due: the run still records itself, with no loads.
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = {c: None for c in control.RUN_LOG_COLUMNS}
        row.update(ADFName=run["ADFName"], pipeline_name=control.RUN_PIPELINE,
                   pipeline_group_id=run["pipeline_group_id"], pipeline_run_id=run["pipeline_group_id"],
                   pipeline_trigger_type=run["pipeline_trigger_type"], job_start_date=started_run,
                   job_end_date=now, job_duration=int(now.timestamp()) - int(started_run.timestamp()),
                   pipeline_status=control.SUCCEEDED)
        empty_run = spark.createDataFrame([tuple(row[c] for c in control.RUN_LOG_COLUMNS)], control.RUN_LOG_SCHEMA)
        store.record(empty_run)
    history = store.read("history")
    return history.where(F.col("pipeline_group_id") == F.lit(run["pipeline_group_id"]))
