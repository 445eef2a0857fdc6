"""Landing: copy a source unchanged into a new timestamped batch under its dated folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.files import batch_path


def land_batch(source: DataFrame, lake: str, zone: str, schema: str, source_name: str,
               run_ts: dt.datetime, fmt: str = "parquet") -> DataFrame:
    """Write ``source`` as the batch ``{zone}/{schema}/{source}/{yyyy}/{MM}/{dd}/{source}_{stamp}.{fmt}``.

    Nothing is cast, trimmed or filled. Rows are returned as written, with
    ``source_file`` set to the batch's relative path.
    """
    rel = batch_path(zone, schema, source_name, run_ts.strftime("%Y-%m-%d_%H-%M-%S"), fmt)
    target = f"{lake.rstrip('/')}/{rel}"
    writer = source.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(target)
    else:
        writer.parquet(target)
    reader = source.sparkSession.read
    stored = reader.schema(source.schema).option("header", "true").csv(target) if fmt == "csv" else reader.parquet(target)
    return stored.withColumn("source_file", F.lit(rel))
