"""Hard negatives: for an anchor and one of its nearest vectors of the same label, near ones of other labels.

Scores are inner products of whole numbers, so they are exact. The anchors of a
block are joined by a minimum spanning tree. A candidate c scores at most
|a - b| * |c| more or less at anchor a than at its parent b, so a score at the
parent bounds the one at the child, and only candidates whose bounds overlap the
anchor's window of wanted scores are scored there. Windows narrow as results
come in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

#: Anchors and candidates that one task compares at once.
ANCHOR_BLOCK, ROW_BLOCK = 2048, 32_768
#: Candidates that are bounded together.
CHUNK = 1024


def quantised(vectors: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """(id, label, v) with every component x as floor(scale * x), x as double.

    Left out are rows without id, label or vector, those with a NULL or
    non-finite component and those of another length than most. Of rows with
    the same id the one with the smallest label, then vector, stays.
    """
    found = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.transform(F.col(vector_column), lambda x: x.cast("double")).alias("x")
    ).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & (F.size("x") > 0)
        & F.forall("x", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    )
    whole = found.select("id", "label", F.transform("x", lambda x: F.floor(x * scale)).alias("v"))
    lengths = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    same_length = whole.where(F.size("v") == (lengths[0]["n"] if lengths else 0))
    return same_length.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v")


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(parent, distance to it, nodes of each depth) of a minimum spanning tree of the rows of x; row 0 is the root."""
    n, square = len(x), (x * x).sum(axis=1)
    parent, distance, depth = np.zeros(n, np.int64), np.zeros(n), np.zeros(n, np.int64)
    nearest, via, outside = np.full(n, np.inf), np.zeros(n, np.int64), np.ones(n, bool)
    last = 0
    for _ in range(n - 1):
        outside[last] = False
        to_last = np.maximum(square + square[last] - 2 * (x @ x[last]), 0)
        closer = to_last < nearest
        nearest[closer], via[closer] = to_last[closer], last
        last = int(np.where(outside, nearest, np.inf).argmin()) if outside.any() else last
        parent[last], depth[last] = via[last], depth[via[last]] + 1
    distance = np.sqrt(((x - x[parent]) ** 2).sum(axis=1))
    return parent, distance, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


def windowed(x: np.ndarray, own: np.ndarray, y: np.ndarray, other: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(anchor, window, candidate, score) of the k best-scoring candidates in each window of each anchor.

    ``x``, ``y``: vectors of anchors and candidates; a candidate counts only
    where ``own`` and ``other`` differ. ``low``, ``high``: one row of windows
    per anchor. Ties go to the smaller of the candidates' ``ids``.
    """
    parent, distance, levels = spanning_tree(x)
    low, windows = low.astype(float), low.shape[1]
    length = np.sqrt((y * y).sum(axis=1)) * (1 + 1e-9)
    best = np.zeros((3, 0))  # window, candidate, score
    for at in range(0, len(y), CHUNK):
        rows, most, least = y[at : at + CHUNK], np.empty((len(x), len(y[at : at + CHUNK]))), np.empty((len(x), len(y[at : at + CHUNK])))
        found = [best]
        for depth, nodes in enumerate(levels):
            if depth:
                reach = distance[nodes, None] * length[None, at : at + CHUNK] + 1e-6
                most[nodes], least[nodes] = most[parent[nodes]] + reach, least[parent[nodes]] - reach
                wanted = np.zeros((len(nodes), len(rows)), bool)
                for w in range(windows):
                    wanted |= (most[nodes] >= low[nodes, w, None]) & (least[nodes] <= high[nodes, w, None])
                wanted &= own[nodes, None] != other[None, at : at + CHUNK]
                some, columns = nodes[wanted.any(axis=1)], np.flatnonzero(wanted.any(axis=0))
            else:
                some, columns = nodes, np.arange(len(rows))
            if not len(some) or not len(columns):
                continue
            scores = x[some] @ rows[columns].T
            most[np.ix_(some, columns)] = least[np.ix_(some, columns)] = scores
            apart = own[some, None] != other[None, at + columns]
            for w in range(windows):
                a, b = np.nonzero(apart & (scores >= low[some, w, None]) & (scores <= high[some, w, None]))
                found.append(np.stack([some[a] * windows + w, at + columns[b], scores[a, b]]))
        best = np.concatenate(found, axis=1)
        best = best[:, np.lexsort((ids[best[1].astype(np.int64)], -best[2], best[0]))]
        first = np.searchsorted(best[0], best[0])
        place = np.arange(best.shape[1]) - first
        full = best[:, place == k - 1]
        low.ravel()[full[0].astype(np.int64)] = full[2]  # worse ones are not wanted any more
        best = best[:, place < k]
    window, candidate = best[0].astype(np.int64), best[1].astype(np.int64)
    return window // windows, window % windows, candidate, best[2].astype(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(float)


def _met(anchors: DataFrame, rows: DataFrame, key: str, search, schema: str) -> DataFrame:
    """Bring blocks of anchors together with blocks of the rows that have the same key."""
    counted = lambda df, name, size: df.groupBy(key).agg(F.ceil(F.count("*") / size).alias(name))
    sizes = staged(counted(anchors, "anchor_blocks", ANCHOR_BLOCK).join(counted(rows, "row_blocks", ROW_BLOCK), key), "block-counts")
    block = lambda name: F.pmod(F.xxhash64("id"), F.col(name))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    left = anchors.join(sizes, key).withColumn("a", block("anchor_blocks")).withColumn("b", every("row_blocks")).drop("anchor_blocks", "row_blocks")
    right = rows.join(sizes, key).withColumn("a", every("anchor_blocks")).withColumn("b", block("row_blocks")).select(key, "a", "b", "id", "label", "v").toDF("key_", "a_", "b_", "id_", "label_", "v_")
    return left.groupBy(key, "a", "b").cogroup(right.groupBy("key_", "a_", "b_")).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Mine negatives for the anchors among ``vectors`` (id, label, v as given by ``quantised``).

    An anchor's positives are the ``positives`` best-scoring other rows of its
    label. For each of them, the ``negatives`` best-scoring rows of other labels
    are returned whose score is ``low`` to ``high`` percent of the positive's.
    Ties go to the smaller id. Scores must stay below 2**53.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Anchors without positives or negatives give no row.
    """
    vectors = staged(vectors.select("id", "label", "v", is_anchor.alias("is_anchor")), "whole-vectors")
    anchors, rows = vectors.where("is_anchor").drop("is_anchor"), vectors.drop("is_anchor")

    def near(own: pa.Table, other: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if own.num_rows and other.num_rows:
            ids, there = own["id"].to_numpy(), other["id_"].to_numpy()
            any_score = np.full((len(ids), 1), np.inf)
            a, _, c, score = windowed(_matrix(own["v"]), ids, _matrix(other["v_"]), there, there, -any_score, any_score, positives)
            out = [ids[a], there[c], score]
        return pa.table(dict(zip(("id", "positive_id", "score"), out)))

    def hard(own: pa.Table, other: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 5
        if own.num_rows and other.num_rows:
            ids, there = own["id"].to_numpy(), other["id_"].to_numpy()
            chosen = own["positives"].to_pylist()
            scores = np.array([[p["score"] for p in c] + [-1] * (positives - len(c)) for c in chosen], np.int64)  # no score lies between -1/2 and -1
            a, w, c, score = windowed(
                _matrix(own["v"]), own["label"].to_numpy(), _matrix(other["v_"]), other["label_"].to_numpy(), there, -(-scores * low // 100), scores * high // 100, negatives
            )
            positive = np.array([[p["positive_id"] for p in c] + [0] * (positives - len(c)) for c in chosen], np.int64)
            out = [ids[a], positive[a, w], scores[a, w], there[c], score]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), out)))

    found = _met(anchors, rows, "label", near, "id long, positive_id long, score long")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "positive_id")
    chosen = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    chosen = chosen.groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    with_positives = staged(anchors.join(chosen, "id").withColumn("all", F.lit(0)), "anchors-with-positives")
    mined = _met(with_positives, rows.withColumn("all", F.lit(0)), "all", hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return mined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
