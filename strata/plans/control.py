"""Load-control jobs over the source registry and the run log.

The run log is kept as two stored tables: staging (table loads of runs not
yet closed) and history (everything else). Closing runs stamps the staged
rows with their run's status and appends them and one run row per run to
history. Both tables only grow: see :class:`RunLogStore`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import truncated_seconds_between
from strata.operators import control
from strata.operators.merge import latest_per_key
from strata.operators.watermarks import after_mark, parse_mark
from strata.session import apply_job_conf, folder_exists, fresh_lake
from strata.sources import catalog
from strata.sources.landing import land_batch
from strata.sources.tables import read_table
from strata.streaming.notifications import notify_runs

REGISTRY = "source_registry"
RUN_LOG = "load_history"

# Parameters of the example runs below.
EXAMPLE_NOW = dt.datetime(2026, 3, 31, 12, 0, 0)
EXAMPLE_SOURCE_TYPE = "SQL"


def _registry(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, root, REGISTRY)


def _log(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, root, RUN_LOG)


def registry_keys(spark: SparkSession, root: str) -> DataFrame:
    """Column prefix and prefixed merge keys of every registry source."""
    return control.registry_keys(_registry(spark, root))


def distinct_schemas(spark: SparkSession, root: str, source_type: str = EXAMPLE_SOURCE_TYPE) -> DataFrame:
    """Schemas holding sources of one source type."""
    return control.distinct_schemas(_registry(spark, root), source_type)


def last_successful_load(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful end time of each table or file in the run log."""
    return control.last_successful_load(_log(spark, root))


def registry_log_join(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows with the last-success groups they match (NULL and '' names equal)."""
    return control.registry_log_join(_registry(spark, root), control.last_successful_load(_log(spark, root)))


def due_sources(spark: SparkSession, root: str, now: dt.datetime = EXAMPLE_NOW,
                source_type: str = EXAMPLE_SOURCE_TYPE) -> DataFrame:
    """Registry sources of one type never loaded successfully or last loaded more than 24 hours before ``now``."""
    return control.due_sources(_registry(spark, root), _log(spark, root), now, source_type)


def load_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Full or incremental acquisition and merge strategy of each registry source's next load."""
    return control.load_strategy(_registry(spark, root), _log(spark, root))


def file_load_count(spark: SparkSession, root: str) -> DataFrame:
    """Run-log rows per file name, whatever their status."""
    return control.file_load_count(_log(spark, root))


def job_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each logged load's duration recomputed as second boundaries crossed, beside the logged value."""
    return control.job_duration(_log(spark, root))


def load_volume_by_table_day(spark: SparkSession, root: str) -> DataFrame:
    """Loads, outcomes, rows moved and time spent per source and day."""
    return control.volume_by_source_day(_log(spark, root))


def run_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sources loaded, failed and skipped by each closed run, with their rows."""
    return control.load_summary(_log(spark, root))


class RunLogStore:
    """The run log as two stored tables that only ever grow: staged loads, and the history of closed runs.

    Every change appends one folder of rows and then one commit naming it, so
    nothing written before is read or written again, and a writer that stops
    before its commit has changed nothing. The commit of a closed run also names
    the staged folders that it settles: those rows are in the history from then on.
    """

    COMMIT = "part string, folder string, settles array<string>"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self, part: str) -> list[str]:
        """Committed folders of a table; staged ones only while no closed run has settled them."""
        if not folder_exists(self.spark, f"{self.path}/commits"):
            return []
        # One short row per change to the log.
        commits = self.spark.read.schema(self.COMMIT).parquet(f"{self.path}/commits/*").collect()
        settled = {folder for c in commits for folder in c.settles}
        return sorted(c.folder for c in commits if c.part == part and c.folder not in settled)

    def _append(self, part: str, rows: DataFrame, settles: list[str]) -> str:
        change = uuid.uuid4().hex
        folder = f"{self.path}/{part}/{change}"
        rows.select(*control.RUN_LOG_COLUMNS).write.parquet(folder)
        commit = self.spark.createDataFrame([(part, folder, settles)], self.COMMIT)
        commit.coalesce(1).write.parquet(f"{self.path}/commits/{change}")
        return folder

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], control.RUN_LOG_SCHEMA)
        return self.spark.read.schema(control.RUN_LOG_SCHEMA).parquet(*folders)

    def read(self, part: str) -> DataFrame:
        """The rows of ``staging`` or ``history``."""
        return self._read(self._folders(part))

    def stage(self, rows: DataFrame) -> None:
        """Append table-load rows to staging."""
        self._append("staging", rows, [])

    def record(self, rows: DataFrame) -> None:
        """Append rows of closed runs to the history."""
        self._append("history", rows, [])

    def promote(self, with_run_rows: bool = False, run_key: str = "pipeline_group_id") -> DataFrame:
        """Move all staged rows to the history, stamped with their run's status; returns what was appended.

        Loads staged after their run was closed get the status it was closed with.
        """
        folders = self._folders("staging")
        staged, history = self._read(folders), self.read("history")
        closed = history.where(F.col("pipeline_name") == F.lit(control.RUN_PIPELINE))
        known = closed.groupBy(run_key).agg(F.min("pipeline_status").alias("_closed_as"))
        status = F.coalesce("_closed_as", "pipeline_status").alias("pipeline_status")
        moved = control.promote(staged).join(known, run_key, "left").select(*[status if c == "pipeline_status" else c for c in control.RUN_LOG_COLUMNS])
        if with_run_rows:
            moved = moved.unionByName(control.run_rows(staged.unionByName(closed), run_key))
        return self._read([self._append("history", moved, folders)])

    def close_runs(self) -> DataFrame:
        """Close every staged run; returns the new run rows (as stored)."""
        return self.promote(with_run_rows=True).where(F.col("pipeline_name") == F.lit(control.RUN_PIPELINE))

    def send_messages(self, runs: DataFrame, run_key: str = "pipeline_group_id") -> None:
        """Append the status message of each of the closed ``runs`` to the outbox; loads are counted over the run's history."""
        messages = control.run_notifications(self.read("history"), run_key)
        messages.join(runs.select(run_key), run_key, "left_semi").write.mode("append").parquet(f"{self.path}/outbox")


def store_from_log(spark: SparkSession, root: str, name: str) -> RunLogStore:
    """A run-log store initialised from the stored run log: staged rows to staging, the rest to history."""
    log = _log(spark, root)
    store = RunLogStore(spark, f"{fresh_lake(spark, name)}/run_log")
    store.record(log.where(~control.is_staged()))
    store.stage(log.where(control.is_staged()))
    return store


def backfill_status(spark: SparkSession, root: str) -> DataFrame:
    """Staged run-log rows of the runs being closed, stamped with their run's status."""
    return control.backfill_status(_log(spark, root))


def promote_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run history after every staged run is closed; staging is left empty."""
    store = store_from_log(spark, root, "promote_run_log")
    store.promote()
    return store.read("history")


def close_run(spark: SparkSession, root: str) -> DataFrame:
    """Close each open run: stamp and promote its staged rows and append one run row; returns the run rows.

    One status message per closed run, with its load counts, goes to the store's outbox.
    """
    store = store_from_log(spark, root, "close_run")
    runs = store.close_runs()
    store.send_messages(runs)
    return runs


def incremental_extract(spark: SparkSession, root: str, db: str = "salesdb-core", schema: str = "SalesLT",
                        table: str = "SalesOrderHeader") -> DataFrame:
    """Rows of the source modified strictly after the stored watermark; all rows when there is none.

    The operational source is stood in for by the latest version of each key
    in its landed table. The watermark is read from the registry row and
    compared as a timestamp literal, so the predicate reaches the scan.
    """
    spec = catalog.BY_NAME[table]
    registry = _registry(spark, root)
    row = registry.where(
        (F.col("DBName") == db) & (F.col("SchemaName") == schema) & (F.col("TableName") == table)
    ).select(parse_mark(F.col("WatermarkValue")).alias("mark")).limit(1).collect()
    mark = row[0]["mark"] if row else None
    return stand_in_source(spark, root, spec, after=F.lit(mark).cast("timestamp"))


def stand_in_source(spark: SparkSession, root: str, spec, after: Column | None = None) -> DataFrame:
    """The operational table as of the last extract: each key's row with the greatest order column.

    With ``after``, only rows modified later. A key's latest row is later than
    the mark exactly if any of its rows is, so the filter applies before the
    aggregation, in the scan.
    """
    rows = read_table(spark, root, spec.table).drop("source_file")
    if after is not None:
        rows = after_mark(rows, spec.order_column, after)
    return latest_per_key(rows, list(spec.keys), [spec.order_column])


def land_to_bronze(spark: SparkSession, root: str, run_ts: dt.datetime = dt.datetime(2026, 4, 1, 6, 0, 0),
                   spec=catalog.ORDER_HEADER) -> DataFrame:
    """Copy the source unchanged into a new timestamped bronze batch; returns the landed rows."""
    lake = fresh_lake(spark, "land_to_bronze")
    source = stand_in_source(spark, root, spec)
    return land_batch(source, lake, "bronze", spec.schema_name, spec.source_name, run_ts)


def stage_rows(status: DataFrame, strategies: DataFrame, run: dict) -> DataFrame:
    """Run-log rows for the loads, succeeded or failed, of a bronze-to-silver status table.

    ``status`` holds schema_name, table_name, status, rows_read, keys_merged,
    pipeline_run_id, job_start_date, job_end_date; ``run`` the run-level
    constants (ADFName, pipeline_name, pipeline_group_id,
    pipeline_trigger_type, source_type, db_name).
    """
    ok = status.where(F.col("status").isin(control.SUCCEEDED, control.FAILED))
    strat = strategies.where(F.col("DBName") == F.lit(run["db_name"])).select(
        F.col("SchemaName").alias("schema_name"), F.col("TableName").alias("table_name"),
        "acquisition_strategy", "merge_strategy",
    )
    joined = ok.join(F.broadcast(strat), ["schema_name", "table_name"], "left")
    values = {
        "ADFName": F.lit(run["ADFName"]),
        "pipeline_name": F.lit(run["pipeline_name"]),
        "pipeline_group_id": F.lit(run["pipeline_group_id"]),
        "pipeline_run_id": F.col("pipeline_run_id"),
        "pipeline_trigger_type": F.lit(run["pipeline_trigger_type"]),
        "job_start_date": F.col("job_start_date"),
        "source_type": F.lit(run["source_type"]),
        "db_name": F.lit(run["db_name"]),
        "schema_name": F.col("schema_name"),
        "table_name": F.col("table_name"),
        "file_name": F.lit(None),
        "acquisition_strategy": F.col("acquisition_strategy"),
        "merge_strategy": F.col("merge_strategy"),
        "data_read": F.col("rows_read"),
        "data_written": F.col("keys_merged"),
        "files_read": F.lit(1),
        "files_written": F.lit(1),
        "table_load_status": F.col("status"),
        "job_end_date": F.col("job_end_date"),
        "job_duration": truncated_seconds_between(F.col("job_start_date"), F.col("job_end_date")),
        "pipeline_status": F.lit(None),
    }
    schema = dict(part.split(" ") for part in control.RUN_LOG_SCHEMA.split(", "))
    return joined.select(*[values[c].cast(schema[c]).alias(c) for c in control.RUN_LOG_COLUMNS])


def run_status_notification(spark: SparkSession, root: str) -> DataFrame:
    """One status message per closed run, from the run log read as a stream."""
    apply_job_conf(spark)
    return notify_runs(spark, f"{root.rstrip('/')}/{RUN_LOG}.parquet", fresh_lake(spark, "notifications"))
