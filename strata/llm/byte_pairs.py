"""Byte-level BPE encoding and decoding.

A text is split into words, and the bytes of each word are merged pair by pair,
lowest rank first. A Python worker merges a word when it first meets it and
remembers the ids. Decoding looks up the bytes of every id in Spark and
concatenates them.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into words.
WORD_PATTERN = regex.compile(
    r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words that a task remembers at once, and the length of the longest of them; longer words are merged with a heap.
WORDS_KEPT = 400_000
LONGEST_KEPT = 64
_NO_RANK = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one token in base64 and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: its bytes, with the leftmost adjacent pair of lowest rank merged until none is left."""
    if len(word) > LONGEST_KEPT:
        return _merge_long(word, ranks)
    rank_of, none = ranks.get, _NO_RANK
    cuts = list(range(len(word) + 1))  # where the parts begin, and the end
    pairs = [rank_of(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank_of(word[cuts[i] : cuts[i + 2]], none)
        if i:
            pairs[i - 1] = rank_of(word[cuts[i - 1] : cuts[i + 1]], none)
    return [ranks[word[start:end]] for start, end in zip(cuts, cuts[1:])]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As :func:`merge_word`, with the pairs in a heap, so time grows with the length of a word and not with its square."""
    size = len(word)
    ends, before = list(range(1, size + 2)), list(range(-1, size))  # of the part that starts at a byte: its end, and the start of the part before it
    pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:  # one of the two parts was merged with another since
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
            if (rank := ranks.get(word[start : ends[end]])) is not None:
                heapq.heappush(pairs, (rank, start, ends[end]))
        if start and (rank := ranks.get(word[before[start] : end])) is not None:
            heapq.heappush(pairs, (rank, before[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


class _WordIds(dict):
    """The ids of words, each a run of 32-bit integers; a word is merged when it is first looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = array("i", merge_word(word.encode(), self.ranks)).tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids


class BytePairs:
    """Column expressions that encode and decode with one set of ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        by_id = {rank: token.hex() for token, rank in ranks.items()}
        # An array literal; the optimiser folds the expression into one value.
        self._pieces = F.split(F.lit(" ".join(by_id.get(i, "") for i in range(max(by_id) + 1))), " ")

    def _ids(self, text: Column, split: Callable[[str], list[str]]) -> Column:
        known = _WordIds(self._ranks)

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            found = [b"".join(map(known.__getitem__, split(t.as_py() or ""))) for t in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

        return ids(text)

    def fold(self, word: Column) -> Column:
        """The ids of one word, which is not split any further."""
        return self._ids(word, lambda w: [w])

    def encode(self, text: Column) -> Column:
        """The ids of a text; an empty array for NULL."""
        return self._ids(text, WORD_PATTERN.findall)

    def decode(self, ids: Column) -> Column:
        """The bytes of an array of ids, one piece after the other."""
        return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(self._pieces, i)), ""))
