"""Clean a document table for training: a chain of stages, each stored as Parquet and read back by the next.

Every stage takes (spark, docs, root) and works on all documents that the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import stages
from strata.llm.staging import staged

STAGES = [
    ("toxicity", stages.without_toxic),
    ("exact dedup", stages.without_copies),
    ("near duplicates", stages.without_near_copies),
    ("secrets", stages.without_secrets),
    ("packing", stages.packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
