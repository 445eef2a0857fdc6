"""Landed files as a stream: read new ones as they arrive, or let those of a stored table arrive again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import files
from strata.operators import inventory


def logical_file(path_col):
    """The landed file a row came from: the file itself, or the folder when Spark wrote it as a directory of parts."""
    last = files.file_name(path_col)
    parent = F.regexp_replace(path_col, r"/[^/]+$", "")
    return F.when(last.startswith("part-"), parent).otherwise(path_col)


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of new files below ``folder``, each with its ``source_file``.

    ``schema`` is that of the rows. With ``source_file`` in it, the files are
    those that :func:`lay_out` wrote; otherwise it is the path of each file.
    """
    laid_out = "source_file" in schema.names
    reader = spark.readStream.schema(schema)
    if not laid_out:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(folder)
    return rows if laid_out else rows.withColumn("source_file", logical_file(F.col("_metadata.file_path")))


def lay_out(rows: DataFrame, folder: str) -> None:
    """Add the rows of a landed table to ``folder`` as files again, apart by ``source_file``.

    Spark sizes the parts, so a file that holds most of the rows is written by many tasks.
    """
    rows.hint("rebalance", "source_file").write.mode("append").partitionBy("source_file").parquet(folder)


def replay(rows: DataFrame, folder: str, run: Callable[[], object], stop: dt.date) -> None:
    """Let the files of a landed table arrive again, in two waves, and run a stream after each.

    The second wave holds the files from ``stop`` on and those without a folder
    date. ``run`` takes what is new, so the second call restarts from a
    checkpoint.
    """
    # The date is read once per file; parsing the path of every row takes longer than the stream.
    dated = inventory.file_inventory(rows).select("source_file", "load_date").collect()
    early = F.coalesce(F.col("source_file").isin([f.source_file for f in dated if f.load_date and f.load_date < stop]), F.lit(False))
    for wave in (early, ~early):
        lay_out(rows.where(wave), folder)
        run()
