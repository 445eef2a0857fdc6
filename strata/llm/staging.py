"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import checkpoint_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from a stored table: a lost executor costs no
    recomputation of the whole plan, and joins on it see plain scans, whose
    skewed keys adaptive execution can split.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
