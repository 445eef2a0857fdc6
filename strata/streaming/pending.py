"""Stream every new landed file of a source into its silver table, not only each day's latest.

A Structured Streaming file source picks up new files; each micro-batch is
merged into silver with the keyed last-writer-wins aggregation of
:mod:`strata.operators.merge`, keyed by each file's batch time. Because that
merge is order-independent and idempotent:

- files may arrive in any order or grouping and the result is the same as
  applying them one by one in batch-time order;
- a micro-batch replayed after a failure (``foreachBatch`` is at-least-once)
  changes nothing the second time.

Progress is checkpointed by Spark, so a restart processes only new files and
a run with no new file changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import inventory
from strata.plans import silver
from strata.plans.loads import SilverLake
from strata.session import apply_job_conf, fresh_lake
from strata.sources import catalog
from strata.sources.catalog import SourceSpec
from strata.sources.tables import read_table
from strata.streaming.landing import replay, stream_files


def merge_micro_batch(batch: DataFrame, lake: SilverLake, spec: SourceSpec) -> None:
    """Merge the well-named files of a micro-batch of landed rows into the source's silver table and record them."""
    apply_job_conf(batch.sparkSession)
    found = inventory.file_inventory(batch).where("batch_ts IS NOT NULL").orderBy("batch_ts", "source_file").collect()  # a row per new file
    if not found:
        return
    chosen = batch.sparkSession.createDataFrame([(f.source_file, f.batch_ts) for f in found], "source_file string, batch_ts timestamp")
    cleaned = silver.clean_batch(inventory.rows_of_files(batch, chosen, carry=("batch_ts",)), spec)
    version, buckets, written = lake.merge(spec, cleaned, sum(f.row_count for f in found))
    lake.commit(spec, found, version, None, buckets, written)


def stream_into_silver(
    spark: SparkSession,
    landing_path: str,
    schema: T.StructType,
    spec: SourceSpec,
    lake: SilverLake,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Run the file stream until every file present now is merged (``availableNow``); returns the query.

    ``landing_path`` holds the landed files; ``schema`` is their schema
    (see :func:`strata.streaming.landing.stream_files`).
    """
    query = (
        stream_files(spark, landing_path, schema, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, epoch: merge_micro_batch(df, lake, spec))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def pending_batches_stream(spark: SparkSession, root: str, stop: dt.date = dt.date(2026, 2, 15)) -> DataFrame:
    """Stream every order-line file into silver, with a stop at ``stop`` and a restart; returns the silver table."""
    apply_job_conf(spark)
    spec = catalog.ORDER_DETAIL
    rows = read_table(spark, root, spec.table)
    work = fresh_lake(spark, "pending_batches_stream")
    lake = SilverLake(spark, f"{work}/lake")
    replay(rows, f"{work}/landing", lambda: stream_into_silver(spark, f"{work}/landing", rows.schema, spec, lake, f"{work}/checkpoint"), stop)
    return lake.table(spec)
