"""Packing of tokenised documents into sequences of a fixed number of tokens.

Pieces matter to packing by their length only, and there are at most as many
lengths as a sequence has tokens. So the plan is made on the histogram of
lengths, by bin completion with branch and bound, whatever the size of the
corpus; Spark counts the lengths, and afterwards deals the planned places to
the pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import neg

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.byte_pairs import read_ranks
from strata.llm.bytetext import limit_batches
from strata.llm.staging import staged

#: Splits a text into words before the byte pairs are merged.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for one token where a text holds it; its id follows the ranks.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer of a ``.tiktoken`` file, read once by each worker."""
    ranks = read_ranks(ranks_path)
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def pieces(docs: DataFrame, ranks_path: str, end_id: int, size: int) -> DataFrame:
    """Tokenise documents, close each with ``end_id`` and cut those of more than ``size`` tokens.

    Returns doc_id, piece, start, length, ids_crc32. Only the first piece of a
    document can be shorter than ``size``. A NULL or empty text is one piece of
    the closing id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                start, n = 0, len(ids) // 4
                length = (n - 1) % size + 1
                for piece in range(-(-n // size)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, length = start + length, size
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    limit_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class _Spent(Exception):
    """The search has visited as many nodes as it may."""


class _Search:
    """Bin completion with backtracking: the largest piece left opens a bin, and every filling that could be right is tried."""

    def __init__(self, size: int, nodes: int):
        self.size, self.nodes = size, nodes

    def fillings(self, left: dict[int, int], lengths: list[int], room: int, spare: int, k: int = 0, taken: tuple[int, ...] = ()) -> Iterator[tuple[int, ...]]:
        """Completions of a bin that waste at most ``spare`` and that no other one dominates.

        ``lengths``: those of ``left`` from the largest on. A filling with room
        for one more piece is dominated by the one that takes it.
        """
        self.nodes -= 1
        if self.nodes < 0:
            raise _Spent
        full, smallest = True, lengths[-1] if lengths else room + 1
        k = max(k, bisect_left(lengths, -room, key=neg))
        while k < len(lengths):
            n = lengths[k]
            if taken.count(n) >= left[n]:
                k += 1
                continue
            full = False
            if spare < room - n < smallest:  # too much is wasted, so a smaller piece must leave room for another
                k = max(k + 1, bisect_left(lengths, smallest - room, key=neg))
                continue
            yield from self.fillings(left, lengths, room - n, spare, k, (*taken, n))
            k += 1
        if full and room <= spare:
            yield taken

    def complete(self, left: dict[int, int], bins: int) -> list[tuple[int, ...]] | None:
        """Pack all pieces into ``bins`` bins; None if that is impossible."""
        open_bins: list[tuple[tuple[int, ...], Iterator[tuple[int, ...]]]] = []
        spare = bins * self.size - sum(n * c for n, c in left.items())
        if spare < 0:
            return None
        left, out, failed = dict(left), [], set()
        while left:
            state = tuple(sorted(left.items()))
            options: Iterator[tuple[int, ...]] = iter(())
            largest = max(left)
            if state not in failed:
                failed.add(state)  # it is never entered again, unless it succeeds
                rest = {n: c - (n == largest) for n, c in left.items() if c > (n == largest)}
                options = self.fillings(rest, sorted(rest, reverse=True), self.size - largest, spare)
            while (filling := next(options, None)) is None:  # go back to the last bin that can be filled in another way
                if not open_bins:
                    return None
                largest, options = open_bins.pop()
                undone = out.pop()
                spare += self.size - sum(undone)
                for n in undone:
                    left[n] = left.get(n, 0) + 1
            open_bins.append((largest, options))
            out.append((largest, *filling))
            spare -= self.size - sum(out[-1])
            for n in out[-1]:
                left[n] -= 1
                if not left[n]:
                    del left[n]
        return out


def _best_fit(left: dict[int, int], size: int, most: int) -> tuple[int, ...]:
    """The largest piece with those that fill its bin best, in ``most`` nodes of the search."""
    largest = max(left)
    rest = {n: c - (n == largest) for n, c in left.items() if c > (n == largest)}
    best: tuple[int, ...] | None = None
    try:
        for filling in _Search(size, most).fillings(rest, sorted(rest, reverse=True), size - largest, size):
            if best is None or sum(filling) > sum(best):
                best = filling
            if sum(best) == size - largest:
                break
    except _Spent:
        pass
    return (largest, *(best or ()))


def plan(histogram: dict[int, int], size: int, tail: int = 40, nodes: int = 100_000) -> list[tuple[int, tuple[int, ...]]]:
    """Pack a histogram of lengths; returns (how many bins, the lengths in each).

    First the largest piece left is completed by the filling of least waste, as
    many equal bins at once as the counts allow; that is the incumbent. If it
    has more bins than the waste bound, the total length over the size, all but
    its last bins are kept and the pieces of those are packed anew: a branch and
    bound tries to save one bin after the other and goes back wherever waste
    rules that out. It begins with the last ``tail`` bins, then takes two and
    four times as many. Packing is NP-hard, so each search ends after ``nodes``
    nodes, and extra bins can remain then.
    """
    total = sum(n * c for n, c in histogram.items())
    bound, left, out = -(-total // size), dict(histogram), []
    while left:
        filling = _best_fit(left, size, 2000)
        times = min(left[n] // filling.count(n) for n in set(filling))
        for n in set(filling):
            left[n] -= times * filling.count(n)
            if not left[n]:
                del left[n]
        out.append((times, filling))
    bins = sum(times for times, _ in out)
    while bins > bound and tail:
        kept, again, opened = list(out), Counter(), 0
        while kept and opened < tail:
            times, filling = kept.pop()
            taken = min(times, tail - opened)
            again.update({n: taken * filling.count(n) for n in set(filling)})
            opened += taken
            if times > taken:
                kept.append((times - taken, filling))
        while bins > bound:
            try:
                fewer = _Search(size, nodes).complete(again, opened - 1)
            except _Spent:
                break
            if fewer is None:
                break
            out, bins, opened = kept + [(1, filling) for filling in fewer], bins - 1, opened - 1
        tail = 2 * tail if kept and tail < 160 else 0
    return out


def pack(piece_rows: DataFrame, size: int, parts: int = 64) -> DataFrame:
    """Give every piece (doc_id, piece, length, ...) a sequence_id and its offset there.

    The pieces of a length are numbered, in ``parts`` parts so that a very
    common length isn't one task's work, and take that length's places in the
    plan in order. The plan has no more rows than its bins have distinct
    fillings, so it is broadcast.
    """
    spark = piece_rows.sparkSession
    rows = piece_rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    counts = {(r["length"], r["part"]): r["count"] for r in rows.groupBy("length", "part").count().collect()}
    histogram: dict[int, int] = {}
    before = []  # how many pieces of that length are in earlier parts
    for (length, part), count in sorted(counts.items()):
        before.append((length, part, histogram.get(length, 0)))
        histogram[length] = histogram.get(length, 0) + count
    places, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for times, filling in plan(histogram, size):
        offset = 0
        for length in filling:
            # ``times`` places in consecutive sequences, from number ``taken`` of this length on.
            places.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    by_length: dict[int, tuple[np.ndarray, ...]] = {}
    for length in histogram:
        own = np.array([p[1:] for p in places if p[0] == length], np.int64)
        by_length[length] = (own[:, 0], own[:, 1], own[:, 2])
    shared = spark.sparkContext.broadcast(by_length)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                first, sequence_from, offset = shared.value[int(length)]
                at = np.searchsorted(first, numbers[own], "right") - 1
                sequences[own] = sequence_from[at] + numbers[own] - first[at]
                offsets[own] = offset[at]
            kept = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sequences), pa.array(offsets)], [*kept, "sequence_id", "offset"])

    starts = spark.createDataFrame(before, "length long, part int, before long")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")
    numbered = (
        rows.join(F.broadcast(starts), ["length", "part"])
        .withColumn("number", F.row_number().over(order) - 1 + F.col("before"))
        .select(*piece_rows.columns, F.col("number").cast("long"))
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in piece_rows.schema) + ", sequence_id long, offset long"
    return numbered.mapInArrow(placed, schema)


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, size: int = 1024) -> DataFrame:
    """Tokenise, cut and pack documents (doc_id, text); one row per piece."""
    return pack(staged(pieces(docs, ranks_path, end_id, size), "pieces"), size)
