"""Reading source tables from an operational database over JDBC, in parallel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    watermark_column: str | None = None,
    watermark: dt.datetime | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias).

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run by parallel tasks. A watermark is
    applied as a typed filter after the read; Spark pushes it into every
    partition's WHERE clause, so only changed rows cross the network.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    if watermark_column is not None and watermark is not None:
        df = df.where(F.col(watermark_column) > F.lit(watermark).cast("timestamp"))
    return df


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Min and max of ``column`` in ``table``, computed by the database (one row comes back)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = jdbc_scan(spark, url, query, properties=properties).collect()[0]
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to a database table, one connection per partition, in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
