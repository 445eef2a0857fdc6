"""Near copies by SimHash fingerprints of 64 bits, found with the general pigeonhole principle.

The bits are dealt to parts, correlated ones together, and every part gets a
threshold of its own. If the thresholds t of m parts add up to bits - m + 1, two
fingerprints that differ in at most ``bits`` places differ in at most t places
of some part. Dynamic programming picks the thresholds with the least estimated
cost, so a part that few fingerprints share may differ in more places, and one
that many share is left out (-1).

A fingerprint is stored under its own value of each part and visits the values
within the threshold. What meets there is compared in full, and only a spanning
forest of the links leaves a bucket, so thousands of near copies don't cost all
of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bytetext import LOWER, WHITE_SPACE, limit_batches, text_blocks, word_spans
from strata.llm.components import components
from strata.llm.staging import staged

WORDS, SEED = 4, 42
#: Shingles hashed at once.
PORTION = 1 << 16
#: Fingerprints that the parts and thresholds are planned on, at most. They decide on cost only, never on results.
SAMPLE = 2048
#: A bucket of more members is dealt to several tasks, each comparing two blocks of it.
BLOCK = 1 << 17
#: What one stored or visiting row costs, in comparisons.
ROW_COST = 300


def _fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of every text of a block."""
    space = WHITE_SPACE[data]
    kept = ~space
    kept[1:] |= ~space[:-1]  # one space after each word
    data = np.where(space, np.uint8(32), LOWER[data])[kept]
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    rows, starts, ends = word_spans(data, offsets, WHITE_SPACE)
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    n = np.where(counts, np.maximum(counts - WORDS + 1, 1), 0)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    owner = np.repeat(np.arange(len(n)), n)
    last = np.minimum(at + WORDS, (first + counts)[owner]) - 1
    text, digest = data.tobytes(), xxhash.xxh64_intdigest
    ones = np.zeros((len(n), 64), np.int64)
    for k in range(0, len(at), PORTION):
        part = slice(k, k + PORTION)
        spans = zip(starts[at[part]].tolist(), ends[last[part]].tolist())
        hashes = np.fromiter((digest(text[a:b], SEED) for a, b in spans), "<u8", len(at[part]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own, begin = np.unique(owner[part], return_index=True)
        ones[own] += np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint as long) of documents (doc_id, text); 0 for texts without words, NULL ones included."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                found = _fingerprints(data, offsets).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), pa.array(found)], ["doc_id", "fingerprint"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class Part:
    """Some of the 64 bits, and in how many of them two fingerprints that meet may differ."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)


def _correlated(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits to parts of about equal size, correlated ones together."""
    left, out = list(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [left[int(correlation[np.ix_(left, left)].sum(axis=1).argmax())]]
        left.remove(group[0])
        while len(group) < size:
            group.append(left[int(correlation[np.ix_(left, group)].sum(axis=1).argmax())])
            left.remove(group[-1])
        out.append(tuple(sorted(group)))
    return out


def _shares(sample: np.ndarray, ones: np.ndarray, bits: tuple[int, ...], most: int) -> np.ndarray:
    """The estimated share of pairs that differ in at most 0, 1, ... ``most`` of some bits."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for b in bits:  # as if the bits were independent, which tells small shares better than a sample
        differ = 2 * ones[b] * (1 - ones[b])
        chance = chance * (1 - differ) + np.append(0, chance[:-1]) * differ
    own = sample & np.uint64(sum(1 << b for b in bits))
    seen = np.zeros(65)
    for k in range(1, len(own)):
        seen += np.bincount(np.bitwise_count(own[k:] ^ own[:-k]), minlength=65)
    return np.maximum(np.cumsum(chance), np.cumsum(seen)[: most + 1] / max(1, seen.sum()))


def plan(sample: np.ndarray, total: int, bits: int) -> list[Part]:
    """The parts and thresholds of least estimated cost for ``total`` distinct fingerprints like those of the sample."""
    table = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    ones = table.mean(axis=0) if len(table) else np.full(64, 0.5)
    spread = np.where(table.std(axis=0) > 0, table.std(axis=0), 1) if len(table) else np.ones(64)
    scaled = (table - ones) / spread
    correlation = np.abs(scaled.T @ scaled) / max(1, len(table))
    best: tuple[float, list[Part]] | None = None
    for m in range(1, 2 * bits + 1):
        reached: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}  # by the sum of thresholds so far
        for group in _correlated(correlation, m):
            shares = _shares(sample, ones, group, bits)
            options = [(0.0, -1)]
            for t in range(min(bits, len(group)) + 1):
                visits = sum(comb(len(group), k) for k in range(1, t + 1)) / 2
                options.append((total * (1 + visits) * ROW_COST + total * total / 2 * shares[t], t))
            following: dict[int, tuple[float, list[Part]]] = {}
            for so_far, (cost, parts) in reached.items():
                for more, t in options:
                    if so_far + t not in following or cost + more < following[so_far + t][0]:
                        following[so_far + t] = (cost + more, parts + [Part(group, t)] * (t >= 0))
            reached = following
        found = reached.get(bits - m + 1)
        if found and (best is None or found[0] < best[0]):
            best = found
    return best[1]


def _places(classes: DataFrame, parts: list[Part]) -> DataFrame:
    """(part, value, own, fingerprint): where each fingerprint is stored (own) and where it visits.

    Of two values of a part the smaller visits the larger, so each pair meets once.
    """
    flips = [np.array([sum(1 << b for b in some) for k in range(1, p.threshold + 1) for some in combinations(p.bits, k)], np.uint64) for p in parts]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            for number, (part, flip) in enumerate(zip(parts, flips)):
                value = prints & np.uint64(part.mask)
                step = max(1, PORTION * 4 // (len(flip) + 1))
                for k in range(0, len(prints), step):
                    own = value[k : k + step]
                    there = own[:, None] ^ flip[None, :]
                    row, which = np.nonzero(there > own[:, None])
                    who = np.concatenate([np.arange(len(own)), row]) + k
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(who), number, np.int32)),
                            pa.array(np.concatenate([own, there[row, which]]).view(np.int64)),
                            pa.array(np.arange(len(who)) < len(own)),
                            pa.array(prints[who].view(np.int64)),
                        ],
                        ["part", "value", "own", "fingerprint"],
                    )

    return classes.mapInArrow(placed, "part int, value long, own boolean, fingerprint long")


def forest(prints: np.ndarray, own: np.ndarray, bits: int) -> tuple[list[int], list[int]]:
    """Links that connect what all links between own members, and between them and visitors, connect."""
    a, b = [], []
    left = np.arange(len(prints))
    waiting = np.ones(len(prints), bool)
    for root in np.flatnonzero(own).tolist():
        if not len(left):
            break
        if not waiting[root]:
            continue
        waiting[root] = False
        left = left[left != root]
        queue = [root]
        for x in queue:
            near = np.bitwise_count(prints[left] ^ prints[x]) <= bits
            if not own[x]:
                near &= own[left]
            if near.any():
                found = left[near].tolist()
                waiting[found] = False
                left = left[~near]
                a += [x] * len(found)
                b += found
                queue += found
            if not len(left):
                break
    return a, b


def _links(places: DataFrame, bits: int, block: int) -> DataFrame:
    """(a, b): linked fingerprints, enough to connect all that are linked."""
    large = staged(places.groupBy("part", "value").count().where(F.col("count") > block).select("part", "value", F.ceil(F.col("count") / block).alias("blocks")), "large-buckets")
    dealt = (
        places.join(large, ["part", "value"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("x", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("part", "value", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), "own", "fingerprint")
    )
    keys = ["part", "value", "x", "y"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(rows: pa.Table) -> pa.RecordBatch:
            key = np.stack([rows[k].to_numpy() for k in keys])
            prints, own = rows["fingerprint"].to_numpy().view(np.uint64), rows["own"].to_numpy()
            starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
            ends = np.append(starts[1:], len(own))
            worth = (ends - starts > 1) & (np.add.reduceat(own.astype(np.int64), starts) > 0)
            out = [np.zeros((2, 0), np.uint64)]
            for s, e in zip(starts[worth].tolist(), ends[worth].tolist()):
                out.append(prints[s:e][np.array(forest(prints[s:e], own[s:e], bits), np.int64)])
            a, b = np.concatenate(out, axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch[k].to_numpy() for k in keys])
            change = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0))
            same = not held or all(held[-1][k][-1].as_py() == batch[k][0].as_py() for k in keys)
            cut = int(change[-1]) + 1 if len(change) else 0
            if cut or not same:  # the last bucket may go on in the next batch
                held.append(batch.slice(0, cut))
                yield found(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield found(pa.Table.from_batches(held))

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(linked, "a long, b long")


def near_copies(docs: DataFrame, bits: int = 4, block: int = BLOCK) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints differ in at most ``bits`` places.

    Words are runs without white space, A-Z lower-cased. A bit of the
    fingerprint is set if it is in over half of the hashes of the text's 4-word
    shingles, repeats included; a shorter text is one shingle. Texts without
    words (NULL or blank) have the fingerprint 0, which links like any other.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links (NULL if no row of the group has an id). Rows
    that repeat an id stand each for itself.
    """
    rows = staged(fingerprints(docs), "fingerprints")
    classes = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "equal-fingerprints")
    total = classes.count()
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) <= min(1 << 30, (2 * SAMPLE << 30) // max(1, total))
    sample = classes.where(chosen).limit(SAMPLE).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    found = components(_links(_places(classes, plan(sample, total, bits)), bits, block)).withColumnRenamed("id", "fingerprint")
    labelled = staged(classes.join(found, "fingerprint", "left").select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")), "labelled-fingerprints")
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = staged(labelled.join(smallest, "component").select("fingerprint", "component_id"), "grouped-fingerprints")
    return rows.join(grouped, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
