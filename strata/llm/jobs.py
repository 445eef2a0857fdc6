"""The operators applied to whole tables; each job takes (spark, root), where ``root`` holds the tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_pairs, exact_dedup, language, neighbours, packing, page_text, repeats, secrets, shingle_join, simhash, toxicity
from strata.llm.bytetext import limit_batches
from strata.session import checkpoint_root

DIGEST_BUCKETS = 32


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """Fit on the labelled ones of the documents, one fifth of them held out."""
    return toxicity.train(docs, _table(spark, root, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label")))


def piece_vocabulary(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Index all documents in a new digest index; one row per document with the copy that stays."""
    return indexed_copies(spark, _table(spark, root, "documents"))


def indexed_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Deduplicate documents against a new digest index in the shared folder."""
    table = f"digest_index_{uuid.uuid4().hex[:12]}"
    exact_dedup.open_index(spark, table, f"{checkpoint_root(spark)}/{table}", DIGEST_BUCKETS)
    return exact_dedup.deduplicate(docs, table, DIGEST_BUCKETS)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model fitted on four fifths of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, docs, root)).select(
        "doc_id",
        (F.coalesce(_fold(5), F.lit(-1)) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document with a model fitted on three quarters of those with a language."""
    docs = _table(spark, root, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (F.coalesce(_fold(4), F.lit(-1)) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document: counts of the strong kinds, a digest of their spans, and all spans as text."""
    found = secrets.scan(_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.STRONG_KINDS),
        F.sha2(secrets.span_digest(F.col("spans"), secrets.STRONG_KINDS), 256).alias("base_sha256"),
        secrets.span_digest(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; one row per piece.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; it defaults to the
    environment variable TOKENIZER_DIR. Id 2 closes every document.
    """
    return packing.pack_documents(_table(spark, root, "documents"), piece_vocabulary(tokenizer_dir), end_id=2, size=1024)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose word 5-grams have a Jaccard similarity of 0.8 or more."""
    return shingle_join.similar_documents(_table(spark, root, "documents"), threshold=80)


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose 64-bit fingerprints differ in at most 4 bits."""
    return simhash.near_copies(_table(spark, root, "documents"), bits=4)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_text.extract(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, among all, of every twentieth embedding."""
    vectors = neighbours.usable(_table(spark, root, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("id") % 20 == 0), k=20)


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode its ids again; digests of both.

    ``tokenizer_dir`` holds ``byte_bpe_multi_50k.tiktoken``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    codec = byte_pairs.BytePairs(byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    limit_batches(spark)
    return docs.select("doc_id", codec.encode(F.col("text")).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document what already stood in earlier text; sizes and a digest of what stays."""
    return repeats.without_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
