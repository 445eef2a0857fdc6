"""Language identification in two steps: the family first, then one-versus-one linear SVMs within it.

A text is described by the relative frequencies of its hashed byte trigrams.
Linear support vector machines, one for each pair of classes, vote for the
family; those of the languages inside the chosen family then vote for the
language, so closely related languages are told apart by models that saw
nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from strata.llm.bytetext import LOWER, NOT_LETTER, text_blocks

#: Families by language code; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz", "ky", "tk"],
    "indo-aryan": ["hi", "ur", "bn", "pa", "mr", "gu", "ne"],
    "semitic": ["ar", "he", "mt", "am"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNDETERMINED = "und"
DIMENSIONS = 4096
_LETTERS = np.where(NOT_LETTER, np.uint8(32), LOWER)


def trigram_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: hashed trigram counts, scaled to length 1 (zero for texts of under three bytes)."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, DIMENSIONS), np.float32)
    letters = _LETTERS[data].astype(np.uint32)
    grams = ((letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16) * np.uint32(2654435761)) >> np.uint32(20)
    rows = np.repeat(np.arange(n), np.diff(offsets))
    inside = rows[:-2] == rows[2:]
    counts = np.bincount(rows[:-2][inside] * DIMENSIONS + grams[inside], minlength=n * DIMENSIONS).reshape(n, DIMENSIONS)
    norms = np.sqrt((counts.astype(float) ** 2).sum(axis=1, keepdims=True))
    return (counts / np.maximum(norms, 1e-9)).astype(np.float32)


def has_letters(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    out = np.zeros(len(column), bool)
    for first, end, data, offsets in text_blocks(column):
        ascii_letters = np.concatenate([[0], np.cumsum(~NOT_LETTER[data] & (data < 128))])
        out[first:end] = np.diff(ascii_letters[offsets]) > 0
    for i in np.flatnonzero(~out):
        out[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return out


@dataclass
class Votes:
    """One-versus-one linear machines over ``classes``."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None  # one column per pair, the bias in the last row

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> "Votes":
        classes = sorted(set(y.tolist()))
        pairs = list(combinations(range(len(classes)), 2))
        columns = []
        for a, b in pairs:
            own = np.isin(y, [classes[a], classes[b]])
            columns.append(_svm(x[own], np.where(y[own] == classes[a], 1.0, -1.0)))
        return cls(classes, pairs, np.stack(columns, axis=1) if columns else None)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class index, confidence 0.5 to 1) of each row; ties in votes go to the larger sum of margins."""
        if self.weights is None:
            return np.zeros(len(x), int), np.ones(len(x))
        margins = x @ self.weights[:-1] + self.weights[-1]
        votes = np.zeros((len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += (margins[:, k] > 0) + 0.01 * np.tanh(margins[:, k])
            votes[:, b] += (margins[:, k] <= 0) - 0.01 * np.tanh(margins[:, k])
        best = votes.argmax(axis=1)
        weakest = np.full(len(x), np.inf)  # the winner's smallest margin against any other class
        for k, (a, b) in enumerate(self.pairs):
            own = np.where(best == a, margins[:, k], np.where(best == b, -margins[:, k], np.inf))
            weakest = np.minimum(weakest, own)
        return best, 1 / (1 + np.exp(-3 * np.clip(weakest, 0, 50)))


def _svm(x: np.ndarray, y: np.ndarray, regularisation: float = 1e-4, steps: int = 120) -> np.ndarray:
    """Weights and bias of a linear SVM (squared hinge loss, both classes of equal weight), by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    y = y.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    momentum, step = 1.0, np.float32(1 / (4.0 + regularisation))
    for _ in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (np.float32(regularisation) * ahead - 2 * ((share * y * slack) @ x))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + np.float32((momentum - 1) / following) * (new - w), new, float(following)
    return w


@dataclass
class LanguageModel:
    families: Votes
    languages: dict[str, Votes]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        labels, scores = np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        if not self.families.classes:
            return labels.tolist(), scores
        for first, end, data, offsets in text_blocks(column):
            x = trigram_frequencies(data, offsets)
            family, family_score = self.families.predict(x)
            for k, name in enumerate(self.families.classes):
                own = np.flatnonzero(family == k)
                votes = self.languages[name]
                language, score = votes.predict(x[own])
                labels[first + own] = np.array(votes.classes, object)[language]
                scores[first + own] = family_score[own] * score
        known = has_letters(column)
        labels[~known], scores[~known] = UNDETERMINED, 0.0
        return labels.tolist(), scores


def fit(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit on trigram frequencies and language codes."""
    families = np.array([FAMILY_OF.get(code, code) for code in languages], object)
    return LanguageModel(Votes.fit(x, families), {f: Votes.fit(x[families == f], languages[families == f]) for f in set(families.tolist())})


def train(docs: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """Fit on at most ``rows_per_language`` distinct texts of each language, those with the smallest hashes.

    ``docs``: text, lang; rows without either are left out. Only the trigram
    frequencies of the chosen texts reach the driver.
    """
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    docs = docs.withColumn("hash", F.xxhash64("text"))
    in_order = Window.partitionBy("lang").orderBy("hash")
    least = docs.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= rows_per_language)
    chosen = docs.join(F.broadcast(least.drop("rank")), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                x = trigram_frequencies(data, offsets).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].slice(first, end - first), pa.array([r.tobytes() for r in x], pa.binary())], ["lang", "x"]
                )

    rows = chosen.mapInArrow(features, "lang string, x binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.x)))
    x = np.array([np.frombuffer(r.x, np.float16) for r in rows], np.float32).reshape(-1, DIMENSIONS)
    return fit(x, np.array([r.lang for r in rows], object))


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row; ``und`` and 0 where a text is NULL or has no letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = shared.value.predict(batch[text_column])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "lang_score"]
            )

    return docs.mapInArrow(labelled, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]))
