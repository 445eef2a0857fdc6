"""Load control over the source registry and the run log, as set-based operators.

The registry lists sources (database, schema, table or file, keys, watermark);
the run log has one row per table load plus one row per closed run. Every
operator works on whole tables: nothing iterates over rows on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import table_prefix_col, truncated_seconds_between
from strata.operators.watermarks import parse_mark

REGISTRY_COLUMNS = (
    "DBName", "SchemaName", "TableName", "FileName", "SourceType",
    "PrimaryKeyColumns", "WatermarkColumn", "WatermarkValue",
)

RUN_LOG_COLUMNS = (
    "ADFName", "pipeline_name", "pipeline_group_id", "pipeline_run_id", "pipeline_trigger_type",
    "job_start_date", "source_type", "db_name", "schema_name", "table_name", "file_name",
    "acquisition_strategy", "merge_strategy", "data_read", "data_written", "files_read",
    "files_written", "table_load_status", "job_end_date", "job_duration", "pipeline_status",
)

RUN_LOG_SCHEMA = (
    "ADFName string, pipeline_name string, pipeline_group_id string, pipeline_run_id string, "
    "pipeline_trigger_type string, job_start_date timestamp, source_type string, db_name string, "
    "schema_name string, table_name string, file_name string, acquisition_strategy string, "
    "merge_strategy string, data_read bigint, data_written bigint, files_read bigint, "
    "files_written bigint, table_load_status string, job_end_date timestamp, job_duration int, "
    "pipeline_status string"
)

# Name of the run-level rows of the run log.
RUN_PIPELINE = "pl_master_ingest"
SUCCEEDED = "Succeeded"
FAILED = "Failed"

# Strategy labels: (acquisition, merge).
FULL = ("Full Load", "Truncate & Load")
INCREMENTAL = ("Incremental Load", "PK-Based Upsert")

# A source is due when its last success is more than this long ago.
RELOAD_INTERVAL = dt.timedelta(hours=24)


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


REGISTRY_SCHEMA = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)


def declare_sources(spark, rows: list[dict], registry: DataFrame | None = None) -> DataFrame:
    """Registry rows for new sources (missing fields NULL; the watermark starts NULL), appended to ``registry``."""
    values = [tuple(r.get(c) for c in REGISTRY_COLUMNS) for r in rows]
    new = spark.createDataFrame(values, REGISTRY_SCHEMA)
    return new if registry is None else registry.unionByName(new, allowMissingColumns=True)


def registry_keys(registry: DataFrame) -> DataFrame:
    """Per registry row: source name, column prefix and prefixed merge keys.

    source_name is TableName, or FileName without its last extension; prefix
    its capitals lower-cased plus '_' (NULL without capitals); key_columns the
    comma-separated keys, trimmed and prefixed in written order (NULL when
    there are none or no prefix, so the source cannot be merged).
    """
    name = F.coalesce(F.col("TableName"), F.regexp_replace(F.col("FileName"), r"\.[^.]*$", ""))
    prefix = table_prefix_col(name)
    keys_text = F.col("PrimaryKeyColumns")
    parts = F.split(keys_text, ",")
    prefixed = F.transform(parts, lambda k: F.concat(prefix, F.regexp_replace(k, r"^\s+|\s+$", "")))
    usable = ~(keys_text.isNull() | (F.regexp_replace(keys_text, r"\s", "") == "")) & prefix.isNotNull()
    return registry.select(
        "DBName", "SchemaName", "TableName", "FileName",
        name.alias("source_name"),
        prefix.alias("prefix"),
        F.when(usable, prefixed).alias("key_columns"),
    )


def distinct_schemas(registry: DataFrame, source_type: str) -> DataFrame:
    """Schemas holding sources of exactly ``source_type`` (case matters)."""
    return registry.where(F.col("SourceType") == F.lit(source_type)).select("SchemaName").distinct()


def last_successful_load(log: DataFrame) -> DataFrame:
    """Latest successful end time per (table_name, file_name) as stored; NULL and '' stay apart."""
    return (
        log.where(F.col("table_load_status") == F.lit(SUCCEEDED))
        .groupBy("table_name", "file_name")
        .agg(F.max("job_end_date").alias("max_job_end_date"))
    )


def registry_log_join(registry: DataFrame, last: DataFrame) -> DataFrame:
    """Registry rows with the last-success groups they match, NULL and '' names being equal.

    Database and schema are not compared. The success table has one row per
    table or file name, so it is broadcast (it is bounded by the number of
    sources, not by the log's length).
    """
    cond = (F.coalesce(registry["TableName"], F.lit("")) == F.coalesce(last["table_name"], F.lit(""))) & (
        F.coalesce(registry["FileName"], F.lit("")) == F.coalesce(last["file_name"], F.lit(""))
    )
    return registry.join(F.broadcast(last), cond, "left").select(
        *[registry[c] for c in REGISTRY_COLUMNS], last["table_name"], last["file_name"], last["max_job_end_date"]
    )


def due_sources(registry: DataFrame, log: DataFrame, now: dt.datetime, source_type: str) -> DataFrame:
    """Registry rows of ``source_type`` never loaded successfully or last loaded before ``now - 24h``."""
    chosen = registry.where(F.col("SourceType") == F.lit(source_type))
    joined = registry_log_join(chosen, last_successful_load(log))
    last = joined.groupBy(*REGISTRY_COLUMNS).agg(F.max("max_job_end_date").alias("_last"))
    cutoff = F.lit(now - RELOAD_INTERVAL).cast("timestamp")
    return last.where(F.col("_last").isNull() | (F.col("_last") < cutoff)).select(
        "DBName", "TableName", "SchemaName", "FileName", "SourceType", "WatermarkColumn", "WatermarkValue"
    )


def file_load_count(log: DataFrame) -> DataFrame:
    """Run-log rows per non-NULL file name, whatever their status, repeats counted."""
    return log.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("load_count")
    )


def load_strategy(registry: DataFrame, log: DataFrame) -> DataFrame:
    """Full or incremental acquisition and truncate-and-load or key-upsert merge per registry row.

    Tables: watermark present -> incremental. Files: seen in the run log
    before (any status) -> incremental.
    """
    counts = file_load_count(log)
    joined = registry.join(F.broadcast(counts), registry["FileName"] == counts["file_name"], "left")
    is_file = ~_blank(F.col("FileName"))
    incremental = F.when(is_file, F.coalesce(F.col("load_count"), F.lit(0)) > 0).otherwise(
        ~_blank(F.col("WatermarkValue"))
    )
    return joined.select(
        "DBName", "SchemaName", "TableName", "FileName",
        F.when(incremental, F.lit(INCREMENTAL[0])).otherwise(F.lit(FULL[0])).alias("acquisition_strategy"),
        F.when(incremental, F.lit(INCREMENTAL[1])).otherwise(F.lit(FULL[1])).alias("merge_strategy"),
    )


def job_duration(log: DataFrame) -> DataFrame:
    """Each load's duration as second boundaries crossed, beside the logged value."""
    return log.select(
        "pipeline_run_id", "job_start_date", "job_end_date",
        truncated_seconds_between(F.col("job_start_date"), F.col("job_end_date")).alias("duration_seconds"),
        F.col("job_duration").alias("logged_duration"),
    )


def is_staged(log: DataFrame | None = None) -> Column:
    """True for staged table-load rows: no pipeline status yet, not a run row."""
    return F.col("pipeline_status").isNull() & (F.col("pipeline_name") != F.lit(RUN_PIPELINE))


def run_status(staged: DataFrame, run_key: str = "pipeline_group_id") -> DataFrame:
    """Status of each run being closed: Succeeded if all its staged loads succeeded, else Failed."""
    ok = F.coalesce(F.col("table_load_status") == F.lit(SUCCEEDED), F.lit(False))
    return staged.groupBy(run_key).agg(
        F.when(F.bool_and(ok), F.lit(SUCCEEDED)).otherwise(F.lit(FAILED)).alias("_run_status")
    )


def backfill_status(log: DataFrame, run_key: str = "pipeline_group_id") -> DataFrame:
    """Staged rows with their run's status set; every other column as stored."""
    staged = log.where(is_staged())
    status = run_status(staged, run_key)
    return staged.join(status, run_key).select(
        *[F.col("_run_status").alias(c) if c == "pipeline_status" else F.col(c) for c in RUN_LOG_COLUMNS]
    )


def promote(log: DataFrame, run_key: str = "pipeline_group_id") -> DataFrame:
    """The run history after closing every staged run: staged rows stamped, all other rows unchanged."""
    status = run_status(log.where(is_staged()), run_key)
    joined = log.join(status, run_key, "left")
    stamped = F.when(is_staged() & F.col("_run_status").isNotNull(), F.col("_run_status")).otherwise(
        F.col("pipeline_status")
    )
    return joined.select(*[stamped.alias(c) if c == "pipeline_status" else F.col(c) for c in RUN_LOG_COLUMNS])


def run_rows(log: DataFrame, run_key: str = "pipeline_group_id") -> DataFrame:
    """One new run-level row per staged run that has no run row yet.

    ADFName and trigger type: the smallest among its staged rows; start: the
    earliest staged start; end: the latest non-NULL staged end; duration in
    second boundaries; status as :func:`run_status`. Twelve columns stay NULL.
    """
    staged = log.where(is_staged())
    closed = log.where(F.col("pipeline_name") == F.lit(RUN_PIPELINE)).select(run_key).distinct()
    ok = F.coalesce(F.col("table_load_status") == F.lit(SUCCEEDED), F.lit(False))
    runs = staged.groupBy(run_key).agg(
        F.min("ADFName").alias("ADFName"),
        F.min("pipeline_trigger_type").alias("pipeline_trigger_type"),
        F.min("job_start_date").alias("job_start_date"),
        F.max("job_end_date").alias("job_end_date"),
        F.when(F.bool_and(ok), F.lit(SUCCEEDED)).otherwise(F.lit(FAILED)).alias("pipeline_status"),
    ).join(closed, run_key, "left_anti")
    values = {
        "pipeline_name": F.lit(RUN_PIPELINE),
        "pipeline_run_id": F.col(run_key),
        "job_duration": truncated_seconds_between(F.col("job_start_date"), F.col("job_end_date")),
    }
    schema = dict(part.split(" ") for part in RUN_LOG_SCHEMA.split(", "))
    out = []
    for c in RUN_LOG_COLUMNS:
        if c in values:
            out.append(values[c].cast(schema[c]).alias(c))
        elif c in runs.columns:
            out.append(F.col(c).cast(schema[c]).alias(c))
        else:
            out.append(F.lit(None).cast(schema[c]).alias(c))
    return runs.select(*out)


def run_notifications(log: DataFrame, run_key: str = "pipeline_group_id") -> DataFrame:
    """One status message per closed run: its run row plus load counts of the run's other rows."""
    runs = log.where(F.col("pipeline_name") == F.lit(RUN_PIPELINE)).select(
        run_key,
        F.col("ADFName").alias("data_factory"),
        F.col("pipeline_status").alias("status"),
        "job_start_date",
        "job_end_date",
    ).dropDuplicates([run_key, "data_factory", "status", "job_start_date", "job_end_date"])
    loads = log.where(F.col("pipeline_name") != F.lit(RUN_PIPELINE)).groupBy(run_key).agg(
        F.count_distinct("pipeline_run_id").alias("loads"),
        F.count_distinct(F.when(F.col("table_load_status") == F.lit(FAILED), F.col("pipeline_run_id"))).alias(
            "failed_loads"
        ),
    )
    return runs.join(loads, run_key, "left").select(
        run_key, "data_factory", "status", "job_start_date", "job_end_date",
        F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce("failed_loads", F.lit(0)).cast("bigint").alias("failed_loads"),
    )


def load_summary(log: DataFrame, run_key: str = "pipeline_group_id") -> DataFrame:
    """Per closed run: sources loaded, failed and skipped, and the rows of such loads; repeated log rows count once.

    A source is loaded if any of its loads succeeded, else failed if any failed.
    Loads are summed up per source first, so every later step sees one row per
    source and run.
    """
    rows = log.dropDuplicates()
    is_run = F.col("pipeline_name") == F.lit(RUN_PIPELINE)
    names = ("db_name", "schema_name", "table_name", "file_name")
    status = F.coalesce("table_load_status", F.lit(""))
    kinds = {"loaded": status == SUCCEEDED, "failed": status == FAILED, "skipped": ~status.isin(SUCCEEDED, FAILED)}
    moved = {"loaded": "data_written", "failed": "data_read", "skipped": "data_read"}
    sources = rows.where(~is_run).groupBy(run_key, *[F.coalesce(n, F.lit("")).alias(n) for n in names]).agg(
        F.when(F.bool_or(kinds["loaded"]), "loaded").when(F.bool_or(kinds["failed"]), "failed").otherwise("skipped").alias("outcome"),
        *[F.sum(F.when(is_kind, F.col(moved[kind]))).alias(f"rows_{kind}") for kind, is_kind in kinds.items()],
    )
    per_run = sources.groupBy(run_key).agg(
        *[F.count_if(F.col("outcome") == kind).alias(f"sources_{kind}") for kind in kinds], *[F.sum(f"rows_{kind}").alias(f"rows_{kind}") for kind in kinds]
    )
    closed = rows.where(is_run).groupBy(run_key).agg(F.min("pipeline_status").alias("pipeline_status"))
    counts = [f"{what}_{kind}" for what in ("sources", "rows") for kind in kinds]
    return closed.join(per_run, run_key, "left").select(
        run_key, "pipeline_status", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def volume_by_source_day(log: DataFrame) -> DataFrame:
    """Loads, outcomes, rows moved and seconds per source and UTC day (run rows excluded, repeats once)."""
    loads = log.where(F.col("pipeline_name") != F.lit(RUN_PIPELINE)).dropDuplicates()
    return loads.groupBy(
        F.coalesce("table_name", "file_name").alias("source"),
        F.to_date("job_start_date").alias("load_date"),
    ).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("table_load_status") == F.lit(SUCCEEDED)).alias("succeeded"),
        F.count_if(F.col("table_load_status") == F.lit(FAILED)).alias("failed"),
        F.sum("data_read").cast("bigint").alias("rows_read"),
        F.sum("data_written").cast("bigint").alias("rows_written"),
        F.sum("job_duration").cast("bigint").alias("seconds"),
    )


def advance_watermarks(registry: DataFrame, marks: DataFrame) -> DataFrame:
    """Registry with each matched source's watermark moved forward to its new mark, never back.

    ``marks`` holds (schema_name, source_name, high_watermark). A registry row
    matches when coalesce(TableName, FileName without extension) is the
    source and SchemaName equals the schema. The stored value is replaced
    (formatted yyyy-MM-dd HH:mm:ss) when it is NULL, '' or an earlier time;
    any other stored value stays.
    """
    name = F.coalesce(F.col("TableName"), F.regexp_replace(F.col("FileName"), r"\.[^.]*$", ""))
    m = marks.select(
        F.col("schema_name").alias("_schema"), F.col("source_name").alias("_source"), F.col("high_watermark").alias("_mark")
    )
    joined = registry.join(F.broadcast(m), (name == F.col("_source")) & (F.col("SchemaName") == F.col("_schema")), "left")
    stored = parse_mark(F.col("WatermarkValue"))
    move = F.col("_mark").isNotNull() & (
        _blank(F.col("WatermarkValue")) | (stored < F.col("_mark"))
    )
    new_value = F.when(move, F.date_format("_mark", "yyyy-MM-dd HH:mm:ss")).otherwise(F.col("WatermarkValue"))
    return joined.select(*[new_value.alias(c) if c == "WatermarkValue" else F.col(c) for c in REGISTRY_COLUMNS])
