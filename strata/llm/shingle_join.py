"""Similarity join of texts on their sets of word 5-grams, by a size-aware heavy-light method.

Texts with equal sets are first reduced to one. Elements have a global order,
rare ones first, and two sets that are similar enough share elements near the
start of that order. Light (small) sets are matched on the pairs of elements
that they can start with: several keys each, but keys that few sets share.
Heavy (large) sets would have too many such pairs and are matched on the
inverted lists of single elements. The boundary between the two is where the
summed cost of both is least.

Candidates are compared exactly. A first round compares every set with one
well-connected member of each of its lists; the second compares the remaining
pairs, those that lie in different components so far. So a group of thousands
of near copies doesn't cost all of its pairs, and no link between components
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bytetext import WHITE_SPACE, limit_batches, mixed, text_blocks, word_hashes
from strata.llm.components import components
from strata.llm.id_filter import likely_in
from strata.llm.staging import staged

WORDS = 5
#: Elements whose frequency is known to the order; all others count as rare. The order needs no more to be right, only to be fast.
FREQUENT = 200_000
#: So many shingles are held at once to see which ones several texts share (32 MB).
COUNTED_AT_ONCE = 4_000_000
#: Light sets have at most this many elements, whatever the costs.
LARGEST_LIGHT = 64
_FACTORS = np.random.default_rng(2).integers(1, 1 << 63, WORDS + 1, dtype=np.uint64) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of a block's texts, by row and hash.

    A text of fewer than five words has its whole sequence as its one shingle.
    """
    rows, words = word_hashes(data, offsets, WHITE_SPACE)
    n = len(words) - WORDS + 1
    parts = []
    if n > 0:
        whole = rows[:n] == rows[WORDS - 1 :]
        sums = np.zeros(n, np.uint64)
        for k in range(WORDS):
            sums += words[k : k + n] * _FACTORS[k]
        parts.append((rows[:n][whole], mixed(sums[whole])))
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    if len(short):
        first = np.cumsum(counts) - counts
        sums = counts[short].astype(np.uint64) * _FACTORS[WORDS]
        for k in range(WORDS - 1):
            has = counts[short] > k
            sums[has] += words[first[short[has]] + k] * _FACTORS[k]
        parts.append((short, mixed(sums)))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows, hashes = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary of 64-bit values per row; ``ends``: where each row's values end, the first entry 0."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer((ends * 8).astype(np.int64)), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, and counts of the most frequent shingles, from all texts.

    A shingle is counted where three of a few thousand texts share it, so rare
    ones cause no traffic.
    """

    def shared(found: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate([*found, np.zeros(0, np.uint64)])
        values.sort()
        common = np.unique(values[2:][values[2:] == values[:-2]])
        n = np.searchsorted(values, common, "right") - np.searchsorted(values, common)
        return pa.RecordBatch.from_arrays([pa.array(common.view(np.int64)), pa.array(n)], ["shingle", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                found.append(shingles(data, offsets)[1])
                held += len(found[-1])
                if held >= COUNTED_AT_ONCE:
                    yield shared(found)
                    found, held = [], 0
        yield shared(found)

    top = docs.select("text").mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = top.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    values, n = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(values)
    return values[order], n[order]


def _sketches(docs: DataFrame, threshold: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set, its first elements in the global order, and the summed length of their lists."""
    values, n = _frequent_shingles(docs)
    shared = docs.sparkSession.sparkContext.broadcast((values, n))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequency = shared.value
        likely = np.zeros(1 << 20, bool)
        likely[(known >> np.uint64(44)).astype(np.int64)] = True
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                rows, hashes = shingles(data, offsets)
                sizes = np.bincount(rows, minlength=end - first)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                sums = np.zeros((2, len(hashes) + 1), np.uint64)
                np.cumsum(mixed(hashes), out=sums[0, 1:])
                np.cumsum(mixed(hashes ^ _FACTORS[0]), out=sums[1, 1:])
                digests = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], axis=1)
                count = np.zeros(len(hashes), np.int64)
                maybe = np.flatnonzero(likely[(hashes >> np.uint64(44)).astype(np.int64)])
                if len(maybe):
                    at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
                    count[maybe] = np.where(known[at] == hashes[maybe], frequency[at], 0)
                order = np.lexsort((hashes, count, rows))
                place = np.arange(len(rows)) - ends[rows]
                keep = place < (sizes - -(-sizes * threshold // 100) + 2)[rows]
                kept_ends = np.concatenate([[0], np.cumsum(np.bincount(rows[keep], minlength=end - first))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array(sizes),
                        _binaries(digests.ravel(), np.arange(end - first + 1) * 2),
                        _binaries(hashes[order][keep], kept_ends),
                        pa.array(np.bincount(rows[keep], count[order][keep] + 1, end - first).astype(np.int64)),
                    ],
                    ["doc_id", "n_shingles", "digest", "first", "list_cost"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketched, "doc_id long, n_shingles long, digest binary, first binary, list_cost long")


def light_boundary(costs: dict[int, tuple[int, int]], threshold: int) -> int:
    """The set size up to which pairs of elements cost less than inverted lists; 0 if none.

    ``costs``: for each set size, how many sets there are and the summed length of the lists they are in.
    """
    best, total, boundary = 0, 0, 0
    for size in sorted(n for n in costs if n <= LARGEST_LIGHT):
        sets, lists = costs[size]
        start = size - -(-size * threshold // 100) + 2
        total += sets * comb(start, 2) - lists
        if total < best:
            best, boundary = total, size
    return boundary


def _lists(representatives: DataFrame, boundary: int, threshold: int) -> DataFrame:
    """(key, doc_id, n, place): the keys under which each set is looked up, with the place of the key's first element."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, n, first in zip(batch["doc_id"].to_pylist(), batch["n_shingles"].to_pylist(), batch["first"]):
                elements = np.frombuffer(first.as_py(), np.uint64)
                if n <= boundary:
                    a, b = np.triu_indices(len(elements), 1)
                    out.append((doc_id, n, mixed(elements[a] * _FACTORS[1] + elements[b] * _FACTORS[2]), a))
                if n * 100 > boundary * threshold:  # a heavy set can be its partner
                    out.append((doc_id, n, elements[:-1], np.arange(len(elements) - 1)))
            lengths = [len(x[2]) for x in out]
            keys = np.concatenate([*(x[2] for x in out), np.zeros(0, np.uint64)])
            places = np.concatenate([*(x[3] for x in out), np.zeros(0, np.int64)])
            ids, sizes = (np.repeat(np.array([x[k] for x in out], np.int64), lengths) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids), pa.array(sizes.astype(np.int32)), pa.array(places.astype(np.int32))],
                ["key", "doc_id", "n", "place"],
            )

    return representatives.mapInArrow(keyed, "key long, doc_id long, n int, place int")


def _may_link(n_a: Column, place_a: Column, n_b: Column, place_b: Column, threshold: int) -> Column:
    """Whether two sets can be similar enough, given their sizes and where their first common element stands in each."""
    most = F.least(n_a - place_a, n_b - place_b)
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * threshold) & (most * (100 + threshold) >= (n_a + n_b) * threshold)


def _pairs_between(member: DataFrame, threshold: int) -> DataFrame:
    """Distinct pairs (a, b) of sets that share a key, lie in different components and can be similar enough.

    ``member``: key, doc_id, n, place, c (the component). Pairs of components
    are found first, so those inside one are never enumerated, however large it is.
    """
    parts = member.groupBy("key", "c").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max(F.col("n") - F.col("place")).alias("rest"))
    p, q = parts.alias("p"), parts.alias("q")
    # What _may_link asks, for the most suitable members that the two components could have.
    sizes = (F.col("p.high") * 100 >= F.col("q.low") * threshold) & (F.col("q.high") * 100 >= F.col("p.low") * threshold)
    common = F.least("p.rest", "q.rest") * (100 + threshold) >= (F.col("p.low") + F.col("q.low")) * threshold
    met = p.join(q, (F.col("p.key") == F.col("q.key")) & (F.col("p.c") < F.col("q.c")) & sizes & common)
    met = staged(met.select(F.col("p.key").alias("key"), F.col("p.c").alias("c"), F.col("q.c").alias("d")), "component-pairs")
    x, y = member.join(met, ["key", "c"]).alias("x"), member.alias("y")
    same_list = (F.col("x.key") == F.col("y.key")) & (F.col("x.d") == F.col("y.c"))
    found = x.join(y, same_list & _may_link(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"), threshold))
    return found.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def _linked(docs: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets have a Jaccard similarity of ``threshold`` percent or more."""
    needed = likely_in(docs.select("doc_id", "text"), pairs.select(F.explode(F.array("a", "b"))))

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch["text"]):
                rows, hashes = shingles(data, offsets)
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=end - first))])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), _binaries(hashes, ends)], ["id", "elements"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= threshold * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Both joins can read one shuffle of the sets, so they are not stored as well.
    sets = needed.mapInArrow(as_sets, "id long, elements binary")
    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("elements").alias("x")), "a")
    two = one.join(sets.select(F.col("id").alias("b"), F.col("elements").alias("y")), "b")
    return two.select("a", "b", "x", "y").mapInArrow(compared, "a long, b long")


def similar_documents(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose word 5-grams have a Jaccard similarity of ``threshold`` percent or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    over links. Texts without words (NULL or blank) link with nothing. Rows
    without an id take part only as copies. Rows that repeat an id are taken
    as one document that has the links of each of its texts.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = _sketches(docs, threshold)
    rows = staged(sketches.drop("first"), "shingle-digests")  # the elements take more room than time, so they are made again below
    filled = rows.where(F.col("n_shingles") > 0)
    with_id = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n_shingles", "list_cost"))  # only such a row can stand for its copies
    classes = staged(filled.groupBy("digest").agg(F.min(with_id).alias("r")).select("digest", "r.*"), "equal-sets")
    sets = classes.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") * (100 - threshold) + threshold >= 100))
    costs = {r.n: (r.sets, r.lists) for r in sets.where(F.col("n_shingles") <= LARGEST_LIGHT).groupBy(F.col("n_shingles").alias("n")).agg(F.count("*").alias("sets"), F.sum("list_cost").alias("lists")).collect()}
    representatives = sketches.join(sets.select("doc_id", "digest"), ["doc_id", "digest"], "left_semi").select("doc_id", "n_shingles", "first")
    lists = _lists(representatives, light_boundary(costs, threshold), threshold)

    # The hub of a list: the set with the fewest rare elements, so the likeliest original of near copies.
    by_key = Window.partitionBy("key")
    shared = staged(lists.withColumn("hub", F.min(F.struct("place", "doc_id", "n")).over(by_key)).withColumn("members", F.count("*").over(by_key)).where("members > 1"), "shared-keys")
    first = shared.where(F.col("doc_id") != F.col("hub.doc_id")).where(_may_link(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place"), threshold))
    first = staged(first.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct(), "hub-pairs")
    links = staged(_linked(docs, first, threshold), "links")
    found = components(links)

    # What is left: pairs of one list in different components.
    member = staged(
        shared.join(found, F.col("doc_id") == F.col("id"), "left").select("key", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("c")), "list-members"
    )
    mixed_keys = member.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("key")
    member = staged(member.join(mixed_keys, "key"), "mixed-lists")
    rest = _pairs_between(member, threshold)
    rest = staged(rest.join(first, ["a", "b"], "left_anti").join(first.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti"), "other-pairs")
    if not rest.isEmpty():
        more = _linked(docs, rest, threshold)
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    grouped = staged(
        classes.join(found, F.col("doc_id") == F.col("id"), "left").select("digest", F.coalesce("component", "doc_id").alias("component_id")), "grouped-sets"
    )
    return (
        filled.select("doc_id", "n_shingles", "digest").join(grouped, "digest").select("doc_id", "n_shingles", "component_id")
        .union(rows.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )
