"""Steps of a cleaning pipeline: each takes (spark, docs, root) and returns the documents it keeps, with their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs, packing, secrets, shingle_join, toxicity
from strata.llm.staging import staged


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The documents whose id is not among the dropped ones, which are stored first so that few of them can be broadcast."""
    return docs.join(staged(dropped.select("doc_id").distinct(), name), "doc_id", "left_anti").select(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity; NULL and empty texts stay unless most texts are toxic."""
    return toxicity.keep_clean(docs, jobs.toxicity_model(spark, docs, root))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text. Documents without an id stay."""
    return _without(docs, jobs.indexed_copies(spark, docs).where("NOT kept"), "dropped-copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the smallest doc_id of each group of similar documents. Documents without an id stay."""
    return _without(docs, shingle_join.similar_documents(docs).where("doc_id <> component_id"), "dropped-near-copies")


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep all documents, with their secrets replaced; n_chars follows the text."""
    clean = secrets.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return clean


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, jobs.piece_vocabulary(), end_id=2, size=1024)
