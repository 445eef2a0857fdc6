"""Grouping of spelling variants: every word points to the far more frequent word that differs from it in one letter.

Words one error apart share a half: cut a word in the middle, and the error
lies in one half only. So a search matches the other half exactly and then
extends across the rest, allowing the error. Both directions are served by one
index each, an FM-index of the words and one of the words read backwards, so
either half can come first. Searches carry intervals of suffix ranks, for all
words of an index at once.

Spark deals the words to indexes by the half that a partner must share, so no
index holds the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

#: Words of one index, about. A half that more words share is dealt to several indexes.
INDEX_WORDS = 25_000
_END = 0


class WordIndex:
    """An FM-index of distinct words, each closed by a delimiter.

    A search reads a word from its first letter on; as a rank search extends
    to the left, the indexed text holds the words backwards.
    """

    def __init__(self, words: list[str]):
        codes = np.frombuffer("\0".join(w[::-1] for w in words).encode("utf-32-le") + b"\0\0\0\0", "<u4").astype(np.int64)
        n = self._n = len(codes)
        rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
        step = 1
        while True:  # sorts all rotations by their first 1, 2, 4, ... letters
            order = np.argsort(rank * n + np.roll(rank, -step), kind="stable")
            pair = (rank * n + np.roll(rank, -step))[order]
            new = np.empty(n, np.int64)
            new[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
            rank, step = new, step * 2
            if rank[order[-1]] == n - 1 or step > n:
                break
        self._suffixes = np.argsort(rank, kind="stable")
        self._before = codes[self._suffixes - 1]  # the Burrows-Wheeler transform
        self._places = np.sort(self._before * n + np.arange(n))  # of every letter, so ranks come from one binary search
        self._word_at = np.cumsum(codes == _END) - (codes == _END)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranks [low, high) after reading one more letter each."""
        return np.searchsorted(self._places, letter * self._n + low), np.searchsorted(self._places, letter * self._n + high)

    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which interval, letter): the distinct letters that can be read next, for intervals of words read equally far.

        Such intervals are equal or disjoint, so each rank is looked at once, however many searches share it.
        """
        low, first, same = np.unique(low, return_index=True, return_inverse=True)
        sizes = high[first] - low
        which = np.repeat(np.arange(len(low)), sizes)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
        found = np.unique(which << 32 | self._before[rank])
        count = np.bincount(found >> 32, minlength=len(low))
        begin, count = (np.cumsum(count) - count)[same], count[same]
        which = np.repeat(np.arange(len(same)), count)
        return which, found[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + begin[which]] & 0xFFFFFFFF

    def words(self, low: np.ndarray) -> np.ndarray:
        """The number of the word whose end was read last."""
        return self._word_at[(self._suffixes[low] + 1) % self._n]


def one_error(index: WordIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which of ``words``, number of an indexed word) of all pairs with one error after the first ``exact`` letters.

    An error is an inserted, deleted or replaced letter. A pair can come twice.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), "<u4").astype(np.int64)
    start = np.cumsum(lengths + 1) - lengths - 1
    everything = index.extend(np.array([_END]), np.array([0]), np.array([index._n]))
    who = np.arange(len(words))
    # Searches without an error so far all stand at the same letter; those with one keep their own place.
    low, high = (np.full(len(words), int(x[0])) for x in everything)
    erring = np.zeros((4, 0), np.int64)  # who, place, low, high
    found = []
    at = 0
    while len(who) or erring.shape[1]:
        if len(who):
            letter = codes[start[who] + at]  # the delimiter once a word is read
            free = np.flatnonzero(at >= exact[who])
            which, other = index.letters(low[free], high[free])
            differs = other != letter[free][which]
            which, other = free[which[differs]], other[differs]
            a, b = index.extend(other, low[which], high[which])
            ended = at == lengths[who[which]]
            word_over = other == _END
            replaced, inserted = ~ended & ~word_over, ~word_over
            dropped = free[(at < lengths[who[free]]) & (letter[free] != codes[np.minimum(start[who[free]] + at + 1, len(codes) - 1)])]  # the last of equal letters
            erring = np.concatenate(
                [
                    erring,
                    np.stack([who[which[replaced]], np.full(replaced.sum(), at + 1), a[replaced], b[replaced]]),
                    np.stack([who[which[inserted]], np.full(inserted.sum(), at), a[inserted], b[inserted]]),
                    np.stack([who[dropped], np.full(len(dropped), at + 1), low[dropped], high[dropped]]),
                ],
                axis=1,
            )
            low, high = index.extend(letter, low, high)
            on = (low < high) & (at < lengths[who])
            who, low, high = who[on], low[on], high[on]
            at += 1
        if erring.shape[1]:
            one, place, a, b = erring
            over = place == lengths[one]
            a, b = index.extend(codes[start[one] + place], a, b)
            done = over & (a < b)
            found.append((one[done], index.words(a[done])))
            on = ~over & (a < b)
            erring = np.stack([one, place + 1, a, b])[:, on]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_words(vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """(word, n, near, near_n) for all pairs of words that differ by one inserted, deleted or replaced code point.

    ``vocabulary``: word (distinct, of two letters or more), n.
    """
    size = F.char_length("w")
    half = lambda n: F.substring(F.col("w"), F.lit(1), n)
    both = vocabulary.select("word", "n", F.explode(F.array(F.struct(F.lit(0).alias("way"), F.col("word").alias("w")), F.struct(F.lit(1).alias("way"), F.reverse("word").alias("w")))).alias("s")).select("word", "n", "s.*")
    # A partner of n letters shares the first (n - 1) // 2 at least, and n is the word's own length give or take one.
    stored = both.withColumn("shared", half(F.floor((size - 1) / 2).cast("int")))
    asked = both.withColumn("shared", F.explode(F.array_distinct(F.array(*(half(F.floor((size + k) / 2).cast("int")) for k in (-2, -1, 0))))))
    crowded = staged(stored.groupBy("way", "shared").count().where(F.col("count") > index_words).select("way", "shared", F.ceil(F.col("count") / index_words).alias("parts")), "crowded-halves")
    indexes = max(1, -(-vocabulary.count() * 2 // index_words))
    number = F.pmod(F.xxhash64("way", "shared"), F.lit(indexes))

    def dealt(rows: DataFrame, part: Column) -> DataFrame:
        rows = rows.join(crowded, ["way", "shared"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        return rows.withColumn("part", part).select("way", number.alias("number"), "part", "word", "n").distinct()

    left = dealt(stored, F.pmod(F.xxhash64("word"), F.col("parts")))
    right = dealt(asked, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).toDF("q_way", "q_number", "q_part", "q_word", "q_n")

    def searched(own: pa.Table, other: pa.Table) -> pa.Table:
        found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if own.num_rows and other.num_rows:
            turn = -1 if own["way"][0].as_py() else 1
            words = other["q_word"].to_pylist()
            lengths = np.array([len(w) for w in words])
            exact = lengths // 2 if turn == 1 else lengths - lengths // 2
            found = one_error(WordIndex([w[::turn] for w in own["word"].to_pylist()]), [w[::turn] for w in words], exact)
        a, b = other.take(pa.array(found[0])), own.take(pa.array(found[1]))
        return pa.table({"word": a["q_word"], "n": a["q_n"], "near": b["word"], "near_n": b["n"]})

    pairs = left.groupBy("way", "number", "part").cogroup(right.groupBy("q_way", "q_number", "q_part")).applyInArrow(searched, "word string, n long, near string, near_n long")
    return pairs.distinct()


def variants(vocabulary: DataFrame, ratio: int = 10, index_words: int = INDEX_WORDS) -> DataFrame:
    """Point each word (word, n: how often it occurs) to its form, the near word of largest n if that is ``ratio`` times its own.

    Near words differ by one code point; of equally frequent ones the first in
    code-point order counts. Returns word, form, root (where following the
    forms ends), n, n_near (how many near words there are) and form_n. A word
    without a form has NULL there and is its own root. NULL words and those of
    under two letters are left out; the counts of repeated words are added up.
    """
    words = vocabulary.where(F.char_length("word") > 1).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = staged(words, "vocabulary")
    best = near_words(words, index_words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("w"))).alias("b"))
    formed = words.join(best, "word", "left").withColumn("has", -F.col("b.n") >= F.col("n") * ratio).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("has"), F.col("b.w")).alias("form"), F.when(F.col("has"), -F.col("b.n")).alias("form_n")
    )
    formed = staged(formed, "forms")
    # Each step is far more frequent than the one before, so chains are short; every round halves what is left of them.
    roots = staged(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if longer.where("moved").isEmpty():
            break
        roots = longer.select("word", "root")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Count the distinct values of column ``word`` that are long and frequent enough; NULL ones are left out."""
    long_enough = words.where(F.char_length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
