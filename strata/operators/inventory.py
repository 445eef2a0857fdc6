"""Landed-file inventory: which files exist, which are daily batches, which are malformed.

Every operator here works on a table of landed rows carrying ``source_file``
(the file's path). File-level facts come from one aggregation over that
column, which Parquet serves from a single, usually dictionary-encoded column,
so the inventory pass reads almost nothing of the row data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import files


def file_inventory(landed: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per landed file: path parts, batch time and row count.

    Columns: source_file, [table_name], schema_name, source_name, load_date,
    file_name, batch_ts, row_count.
    """
    counts = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    cols = [F.col("source_file")]
    if table_name is not None:
        cols.append(F.lit(table_name).alias("table_name"))
    cols += per_file_columns()
    return counts.select(*cols, "row_count")


def per_file_columns() -> list:
    """Path parts and batch time of an aggregated file row (with ``row_count``).

    The expressions reference ``row_count`` (always positive), so filters on
    them stay above the per-file aggregation and the parsing runs once per
    file, not once per landed row.
    """
    path = F.when(F.col("row_count") > 0, F.col("source_file"))
    return files.file_columns(path)


def daily_batches(inventory: DataFrame) -> DataFrame:
    """The daily batch of each source and folder date: the well-named file with the latest batch time.

    Malformed names never win; a folder holding only malformed names has no
    batch. Columns: source_name, load_date, source_file, batch_ts (plus
    row_count when the inventory has it).
    """
    carried = [c for c in ("row_count", "schema_name") if c in inventory.columns]
    best = F.max(F.struct("batch_ts", "source_file", *carried)).alias("b")
    return (
        inventory.where(F.col("batch_ts").isNotNull() & F.col("load_date").isNotNull())
        .groupBy("source_name", "load_date")
        .agg(best)
        .select(
            "source_name",
            "load_date",
            F.col("b.source_file").alias("source_file"),
            F.col("b.batch_ts").alias("batch_ts"),
            *[F.col(f"b.{c}").alias(c) for c in carried],
        )
    )


def malformed_files(inventory: DataFrame) -> DataFrame:
    """Landed files whose names carry no valid batch time; loads skip them."""
    return inventory.where(F.col("batch_ts").isNull()).select(
        "source_file", "source_name", "load_date", "row_count"
    )


def rows_of_files(landed: DataFrame, chosen: DataFrame, carry: tuple[str, ...] = ("load_date", "batch_ts")) -> DataFrame:
    """Rows of ``landed`` that belong to the files in ``chosen``, tagged with ``carry`` columns.

    ``chosen`` is file-level metadata: at most one row per landed file, and
    landed files are bounded by the extract schedule (a few per source and
    day), not by data volume. It is broadcast, so the large side is never
    shuffled.
    """
    side = chosen.select("source_file", *carry)
    return landed.join(F.broadcast(side), "source_file", "inner")


def rows_in_folder(landed: DataFrame, day: dt.date) -> DataFrame:
    """Rows of every file in the ``yyyy/MM/dd`` folder of ``day``, with ``load_date``.

    The folder test is a string predicate on the path, evaluated during the
    scan; with a real directory layout the same selection is a path glob.
    """
    marker = f"/{day:%Y}/{day:%m}/{day:%d}/"
    return landed.where(F.col("source_file").contains(marker)).withColumn(
        "load_date", F.lit(day)
    ).where(files.folder_date(F.col("source_file")) == F.lit(day))
