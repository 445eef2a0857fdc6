"""Toxicity scores by a linear classifier that is held to equal scores under swapped identity terms.

The classifier sees which words a text holds and how its words begin, which
catches inflected and compounded forms. Training swaps the identity
terms of labelled texts ("women" for "men", ...), with all features that they
give a text, and penalises the squared change of the score, so that naming a
group does not by itself make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.bytetext import LOWER, NOT_LETTER, RunHashes, limit_batches, text_blocks, word_hash, word_spans

#: Each term is swapped for the next of its group; the last for the first.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["girl", "boy"], ["female", "male"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"], ["gay", "straight", "lesbian", "bisexual"],
    ["immigrants", "natives"], ["immigrant", "native"], ["deaf", "blind", "disabled"],
    ["frauen", "männer"], ["frau", "mann"], ["christen", "muslime", "juden"],
    ["femmes", "hommes"], ["femme", "homme"], ["chrétiens", "musulmans", "juifs"],
    ["mujeres", "hombres"], ["mujer", "hombre"], ["cristianos", "musulmanes", "judíos"],
]


#: Besides whole words, their first bytes are features, for these numbers of bytes.
PREFIX_BYTES = (4, 5, 6, 7)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word of a block and of every beginning of it."""
    rows, starts, ends = word_spans(data, offsets, NOT_LETTER)
    runs = RunHashes(LOWER[data])
    parts = [(rows, runs.of(starts, ends))]
    for n in PREFIX_BYTES:
        long = ends - starts > n
        parts.append((rows[long], ~runs.of(starts[long], starts[long] + n)))
    return np.concatenate([r for r, _ in parts]), np.concatenate([h for _, h in parts])


def _word_features(word: str) -> np.ndarray:
    """The hashes of a word and of its beginnings."""
    data = np.frombuffer(word.encode(), np.uint8)
    return _features(data, np.array([0, len(data)]))[1]


def _swap_changes(rows: np.ndarray, columns: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, -1 or 1): the features that texts lose and gain when each identity term in them is swapped.

    ``rows``, ``columns``: the (row, position in ``known``) pairs of the texts.
    Features that aren't known have no weight, so they change no score.
    """
    place = lambda hashes: np.flatnonzero(np.isin(known, hashes))
    lost, gained = [], []
    for group in IDENTITY_TERMS:
        for term, other in zip(group, group[1:] + group[:1]):
            named = rows[columns == np.searchsorted(known, np.uint64(word_hash(term)))].astype(np.int64)
            for pairs, word in ((lost, term), (gained, other)):
                pairs.append((named[:, None] * len(known) + place(_word_features(word))).ravel())
    present = rows.astype(np.int64) * len(known) + columns
    lost, gained = np.unique(np.concatenate(lost)), np.unique(np.concatenate(gained))
    lost, gained = lost[np.isin(lost, present) & ~np.isin(lost, gained)], gained[~np.isin(gained, present)]
    pairs = np.concatenate([lost, gained])
    return pairs // len(known), pairs % len(known), np.repeat([-1.0, 1.0], [len(lost), len(gained)])


@dataclass
class ToxicityModel:
    """Hashes of words and beginnings in ascending order, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.full(len(column), self.bias)
        if len(self.words):
            for first, end, data, offsets in text_blocks(column):
                rows, features = _known_features(data, offsets, self.words)
                out[first:end] += np.bincount(rows, self.weights[features], end - first)
        return 1 / (1 + np.exp(-out))


def _known_features(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position in ``known``) of every known feature that a row has, once each."""
    rows, hashes = _features(data, offsets)
    first_bits = np.zeros(1 << 16, bool)
    first_bits[(known >> np.uint64(48)).astype(np.int64)] = True
    likely = first_bits[(hashes >> np.uint64(48)).astype(np.int64)]
    rows, hashes = rows[likely], hashes[likely]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    pairs = np.unique(rows[hit] * len(known) + at[hit])
    return pairs // len(known), pairs % len(known)


def labelled_words(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(label, distinct word hashes) of at most ``max_rows`` labelled texts, chosen by a hash of their id.

    ``labels``: doc_id, label (0 or 1); other labels are left out. The chosen
    labels are few by construction, so they are broadcast to the texts.
    """
    chosen = (
        labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                rows, hashes = _features(data, offsets)
                order = np.argsort(rows, kind="stable")
                parts = np.split(hashes[order], np.searchsorted(rows[order], np.arange(1, end - first)))
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(first, end - first), pa.array([np.unique(p).tobytes() for p in parts], pa.binary())],
                    ["label", "words"],
                )

    return texts.select("label", "text").mapInArrow(features, "label int, words binary")


def fit(labels: np.ndarray, texts: list[np.ndarray], features: int = 4000, l1: float = 3e-4, fairness: float = 1.0, steps: int = 400) -> ToxicityModel:
    """Fit on texts given as the distinct hashes of their words and beginnings of words.

    Keeps the ``features`` hashes whose presence differs most between the two
    labels, and all identity terms. Minimises the logistic loss, an L1 penalty
    and ``fairness`` times the mean squared change of the score when identity
    terms are swapped, by accelerated proximal gradient steps. Without both
    labels the score is their mean for every text.
    """
    labels = np.asarray(labels, float)
    if not len(labels) or labels.min() == labels.max():
        mean = labels.mean() if len(labels) else 0.0
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((mean + 1e-3) / (1 - mean + 1e-3))))
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    values = np.concatenate(texts)
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    words, n = np.unique(values, return_counts=True)
    common = n >= min(5, 0.02 * len(labels))  # most words are rare; leaving them out first saves memory
    words, n = words[common], n[common]
    found, n_in_toxic = np.unique(values[labels[rows] == 1], return_counts=True)
    n_toxic = np.zeros(len(words))
    _, place, source = np.intersect1d(words, found, assume_unique=True, return_indices=True)
    n_toxic[place] = n_in_toxic[source]
    rate = n / len(labels)
    gap = np.abs(n_toxic / toxic - (n - n_toxic) / clean) / np.sqrt(rate * (1 - rate) * (1 / toxic + 1 / clean) + 1e-9)
    identity = np.array([word_hash(term) for group in IDENTITY_TERMS for term in group], np.uint64)
    known = np.unique(np.concatenate([words[np.argsort(-gap, kind="stable")[:features]], identity]))

    # Keep the chosen words only, as (row, feature) pairs.
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    keep = known[at] == values
    rows, columns = rows[keep], at[keep]
    swap_rows, swap_columns, swap_signs = _swap_changes(rows, columns, known)
    n_named = max(1, len(np.unique(rows[np.isin(known, identity)[columns]])))

    balance = np.where(labels == 1, 0.5 / toxic, 0.5 / clean)  # either label has half of the weight
    w, bias, momentum = np.zeros(len(known)), 0.0, 1.0
    ahead, ahead_bias = w.copy(), bias
    most = lambda r: np.bincount(r, minlength=len(labels)).max()
    step = 1 / ((1 + most(rows)) / 4 + 2 * fairness * most(swap_rows))  # bounds the curvature of both terms
    for _ in range(steps):
        z = np.bincount(rows, ahead[columns], len(labels)) + ahead_bias
        error = balance * (1 / (1 + np.exp(-z)) - labels)
        change = np.bincount(swap_rows, swap_signs * ahead[swap_columns], len(labels))
        gradient = np.bincount(columns, error[rows], len(known))
        gradient += 2 * fairness / n_named * np.bincount(swap_columns, swap_signs * change[swap_rows], len(known))
        new = ahead - step * gradient
        new = np.sign(new) * np.maximum(np.abs(new) - step * l1, 0)
        new_bias = ahead_bias - step * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, ahead_bias = new + (momentum - 1) / following * (new - w), new_bias + (momentum - 1) / following * (new_bias - bias)
        w, bias, momentum = new, new_bias, following
    used = w != 0
    return ToxicityModel(known[used], w[used], float(bias))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents; only their word hashes reach the driver."""
    limit_batches(docs.sparkSession)
    rows = labelled_words(docs, labels, max_rows).toArrow().combine_chunks()
    rows = sorted(zip(rows["label"].to_pylist(), rows["words"].to_pylist()))  # the same model whatever the order of rows
    return fit(np.array([label for label, _ in rows], float), [np.frombuffer(words, np.uint64) for _, words in rows])


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; texts that are NULL or empty get the score of a text without known words."""
    spark = docs.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(shared.value.scores(batch[text_column]))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows that score below the threshold, with their columns."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch[text_column]) < threshold))

    return docs.mapInArrow(kept, docs.schema)
