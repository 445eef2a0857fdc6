"""Nearest vectors by inner product, with learned partitions.

The nearest-neighbour graph of a bounded sample is cut into parts of equal
size that keep neighbours together. A small classifier learns to tell, from a
vector alone, which parts its neighbours lie in. It deals every vector to its
most probable part and sends every query to several; the vectors there are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

#: Vectors that the partitions are learned from, at most.
SAMPLE = 8192
#: Rows of one block of vectors or queries; larger parts are cut into blocks.
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 16_384


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, v) of the vectors that can be compared.

    Left out are those that are NULL, empty, all zero, hold a NULL or
    non-finite component, or have another length than most, and rows without id.
    """
    v = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    found = vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull()
        & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    )
    sizes = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return found.where(F.size("v") == (sizes[0]["n"] if sizes else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores of each row, largest first."""
    k = min(k, scores.shape[1])
    top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)


def balanced_parts(neighbours: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph (one row of neighbours per node) into parts of equal size with few edges between them.

    Grows the parts from a breadth-first order of the graph, then lets nodes
    move, in rounds, to the part that most of their neighbours are in, the
    surest first and only while it has room.
    """
    n = len(neighbours)
    order, seen = [], np.zeros(n, bool)
    for root in range(n):
        if not seen[root]:
            seen[root], queue = True, [root]
            for node in queue:
                new = [int(x) for x in neighbours[node] if not seen[x]]
                seen[new] = True
                queue.extend(dict.fromkeys(new))
            order += queue
    part = np.zeros(n, np.int64)
    part[order] = np.arange(n) * parts // n
    room = -(-n // parts) * 105 // 100 + 1
    sources = np.repeat(np.arange(n), neighbours.shape[1])
    for _ in range(rounds):
        near = np.bincount(sources * parts + part[neighbours.ravel()], minlength=n * parts).reshape(n, parts)
        near += np.bincount(neighbours.ravel() * parts + part[sources], minlength=n * parts).reshape(n, parts)
        best = near.argmax(axis=1)
        gain = near[np.arange(n), best] - near[np.arange(n), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[node]] < room:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
                moved += 1
        if moved < n // 200:
            break
    return part


@dataclass
class Router:
    """A linear softmax classifier over the parts, and how many parts a query visits."""

    weights: np.ndarray
    probes: int

    def parts(self, x: np.ndarray, n: int) -> np.ndarray:
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return _top(x @ self.weights[:-1] + self.weights[-1], n)


def learn(sample: np.ndarray, parts: int, recall: float = 0.97, k: int = 20, steps: int = 150) -> Router:
    """Partition a sample and fit the router.

    The number of probes is the smallest with which queries from the sample
    find the given share of their k nearest vectors in it.
    """
    if parts <= 1 or len(sample) <= k + 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    near = []
    for at in range(0, len(sample), 1024):
        scores = sample[at : at + 1024] @ sample.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        near.append(_top(scores, k))
    near = np.concatenate(near)
    part = balanced_parts(near[:, :10], parts)
    own = np.eye(parts)[part]
    target = (own + own[near].mean(axis=1)) / 2
    x = np.hstack([sample / np.linalg.norm(sample, axis=1, keepdims=True), np.ones((len(sample), 1))])
    w, speed = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    for _ in range(steps):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - 2.0 * (x.T @ (p - target) / len(x) + 1e-5 * w)
        w = w + speed
    router = Router(w, parts)
    ranked = router.parts(sample, parts)
    place = np.empty_like(ranked)
    np.put_along_axis(place, ranked, np.arange(parts)[None, :], 1)
    visited_at = np.take_along_axis(place, ranked[:, 0][near], 1)  # which probe finds each neighbour
    found = np.cumsum(np.bincount(visited_at.ravel(), minlength=parts)) / near.size
    router.probes = int(np.searchsorted(found, recall)) + 1
    return router


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = 16) -> DataFrame:
    """The k nearest of ``vectors`` for each of ``queries`` (both: id, v as given by ``usable``), by inner product.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query's own id is left out. Tables of under 256 vectors a
    part get fewer parts, down to one, which is an exact search.
    """
    vectors = staged(vectors, "vectors")
    total, n_queries = vectors.count(), queries.count()
    parts = max(1, min(parts, total // 256))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()
    router = learn(_matrix(sample["v"]), parts) if total else Router(np.zeros((1, 1)), 1)
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def routed(n: int):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    chosen = shared.value.parts(_matrix(batch["v"]), n)
                    yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array(list(chosen.astype(np.int32)), pa.list_(pa.int32()))], ["id", "v", "parts"])

        return route

    schema = "id long, v array<double>, parts array<int>"
    dealt = staged(vectors.mapInArrow(routed(1), schema).select("id", "v", F.col("parts")[0].alias("part")), "dealt-vectors")
    largest = dealt.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    vector_blocks, query_blocks = -(-largest // VECTOR_BLOCK), max(1, -(-n_queries // QUERY_BLOCK))
    block = lambda seed, n: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = dealt.withColumn("vb", block(1, vector_blocks)).withColumn("qb", every(query_blocks))
    right = queries.mapInArrow(routed(router.probes), schema).select("id", "v", F.explode("parts").alias("part"))
    right = right.withColumn("qb", block(2, query_blocks)).withColumn("vb", every(vector_blocks))

    def compared(a: pa.Table, b: pa.Table) -> pa.Table:
        out = []
        if a.num_rows and b.num_rows:
            ids, x, query_ids, q = a["id"].to_numpy(), _matrix(a["v"]), b["id"].to_numpy(), _matrix(b["v"])
            for at in range(0, len(q), 256):
                scores = q[at : at + 256] @ x.T
                scores[query_ids[at : at + 256, None] == ids[None, :]] = -np.inf
                kth = -np.partition(-scores, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
                for row, least in enumerate(kth):
                    near = np.flatnonzero((scores[row] >= least - 1e-9 * (1 + abs(least))) & (scores[row] > -np.inf))
                    exact = (x[near] * q[at + row]).sum(axis=1)  # summed alike for all vectors, so equal vectors tie
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append((np.full(len(best), query_ids[at + row]), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ("part", "vb", "qb")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compared, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
