"""Exact duplicates by a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, anti-joined with the index (the index side is
read bucket by bucket, never shuffled) and what is new is appended. Only
DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import staged

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with A-Z lower-cased; NULL counts as empty.

    For texts of ASCII characters alone the built-in lower() changes just these letters.
    """
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.unhex(F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower())), 256))


def open_index(spark: SparkSession, table: str, path: str, buckets: int) -> None:
    """Attach the index stored at ``path`` as ``table``, creating it when there is none."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    spark.catalog.refreshTable(table)


def deduplicate(docs: DataFrame, table: str, buckets: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deduplicate one batch against the index and itself, and add its new texts to the index.

    Returns one row per document: doc_id, keep_id (the document whose copy
    stays: the index's entry, or the largest id of the batch), group_size
    (rows of the batch with that text), kept, text_sha256. Texts are equal when
    identical after lower-casing A-Z; NULL equals empty. Rows without an id
    never displace others; where every copy lacks one, keep_id is NULL and all
    are kept, as are rows that repeat both id and text. Running a batch again
    gives the same rows and leaves the index as it is.
    """
    spark = docs.sparkSession
    rows = staged(docs.select(F.col(id_column).cast("long").alias("doc_id"), text_digest(F.col(text_column)).alias("digest")), "digests")
    groups = staged(rows.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size")), "digest-groups")
    index = spark.table(table)
    new = groups.join(index.hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("last_id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(table)
    spark.catalog.refreshTable(table)
    # Stored again before the join, so that a text with very many copies can be split over tasks.
    kept = staged(groups.join(spark.table(table).hint("merge"), "digest").select("digest", "keep_id", "group_size"), "kept-digests")
    return rows.join(kept, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
