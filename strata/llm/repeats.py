"""Removal of text that already stood elsewhere: every byte inside a string of 100 bytes that also starts earlier.

Every window of 100 bytes has an anchor, the gram in it with the smallest hash,
and equal windows have equal anchors. Neighbouring windows with one anchor form
a stretch. So equal windows are found among the stretches of one anchor only:
whole stretches that equal an earlier one are settled by their digests, and
where stretches of an anchor differ, their bytes are brought together and the
Burrows-Wheeler transforms of their shards are merged, which yields the common
prefixes of 100 bytes. Anchors with too many stretches for that are settled by
digests of their windows, of which every batch of rows keeps the first only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bytetext import RunHashes, limit_batches, text_blocks
from strata.llm.id_filter import likely_in
from strata.llm.staging import staged
from strata.llm.suffix_merge import GRAM, equal_prefixes

LENGTH = 100
ANCHOR = 32
#: Stretches of one anchor beyond this number are not brought together, but compared by digests of their windows.
CROWDED = 5_000
#: Bytes of stretches whose transforms are merged at once.
CHUNK_BYTES = 2 << 20


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start in the row, length, anchor hash, content hash) of every stretch of a block, in order."""
    starts = np.arange(max(0, len(data) - LENGTH + 1))
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts = starts[starts + LENGTH <= offsets[1:][rows]] if len(starts) else starts
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    runs = RunHashes(data)
    hashes = runs.windows(ANCHOR)
    # Least hash of each run of grams, the first of equal ones: positions take the low bits.
    width, low = LENGTH - ANCHOR + 1, np.uint64(int(len(data)).bit_length())
    keys = np.full(-(-len(hashes) // width) * width, np.uint64(2**64 - 1))
    keys[: len(hashes)] = hashes >> low << low | np.arange(len(hashes), dtype=np.uint64)
    table = keys.reshape(-1, width)
    from_left = np.minimum.accumulate(table, axis=1).ravel()
    from_right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(from_right[starts], from_left[starts + width - 1])
    anchors = (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + LENGTH
    rows = np.searchsorted(offsets, begin, "right") - 1
    return rows, begin - offsets[rows], end - begin, hashes[anchors[first]].view(np.int64), runs.of(begin, end).view(np.int64)


def _stretch_rows(docs: DataFrame) -> DataFrame:
    """doc_id, start, length, anchor, content, known: whether an earlier copy stands in the same batch of rows.

    Known ones need no partner any more, so each gets an anchor of its own; a
    stretch that very many texts hold is thereby reduced before the shuffle.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            parts = []
            for first, _, data, offsets in text_blocks(batch["text"]):
                rows, *rest = stretches(data, offsets)
                parts.append((ids[first + rows], *rest))
            if not parts:
                continue
            doc, start, length, anchor, content = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((start, doc, content))
            known = np.zeros(len(doc), bool)
            known[order[1:]] = content[order[1:]] == content[order[:-1]]
            anchor[known] = (doc[known] * 0x9E3779B1 + start[known]) ^ content[known]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(length.astype(np.int16)), pa.array(anchor), pa.array(content), pa.array(known)],
                ["doc_id", "start", "length", "anchor", "content", "known"],
            )

    return docs.mapInArrow(found, "doc_id long, start int, length short, anchor long, content long, known boolean")


def _merged_spans(contexts: DataFrame) -> DataFrame:
    """(doc_id, start, length) of the repeated windows among stretches (anchor, doc_id, start, bytes), first ones left out."""

    def covered(doc: np.ndarray, start: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        positions, groups = equal_prefixes(data, offsets, LENGTH // GRAM)
        text = np.searchsorted(offsets, positions, "right") - 1
        at = start[text] + positions - offsets[text]
        order = np.lexsort((at, doc[text], groups))
        later = order[1:][groups[order[1:]] == groups[order[:-1]]]
        d, s = doc[text[later]], at[later]
        order = np.lexsort((s, d))
        d, s = d[order], s[order]
        new = np.ones(len(d), bool)
        new[1:] = (d[1:] != d[:-1]) | (s[1:] > s[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(d))[: len(first)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(d[first]), pa.array(s[first].astype(np.int32)), pa.array((s[last] - s[first] + LENGTH).astype(np.int32))], ["doc_id", "start", "length"]
        )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "start", "bytes"))):
                if size > CHUNK_BYTES and row[0] != held[-1][0]:  # an anchor's stretches stay together
                    yield covered(np.array([r[1] for r in held]), np.array([r[2] for r in held]), [r[3] for r in held])
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield covered(np.array([r[1] for r in held]), np.array([r[2] for r in held]), [r[3] for r in held])

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(merged, "doc_id long, start int, length int")


def _crowded_spans(texts: DataFrame) -> DataFrame:
    """(doc_id, start, length) of the repeated windows among the wanted stretches of texts (doc_id, text, wanted), first ones left out.

    Within a batch of rows all but the first of equal windows are settled at
    once, so however many texts hold a window, few rows of it are shuffled.
    """

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[bytes, tuple[int, int]] = {}
            runs: list[list[int]] = []  # doc_id, start and length of repeated text
            order = np.argsort(batch["doc_id"].to_numpy(), kind="stable").tolist()
            for i in order:
                doc_id, data = batch["doc_id"][i].as_py(), batch["text"][i].as_buffer().to_pybytes()
                for w in sorted(batch["wanted"][i].as_py(), key=lambda w: w["start"]):
                    for at in range(w["start"], w["start"] + w["length"] - LENGTH + 1):
                        place = (doc_id, at)
                        if first.setdefault(hashlib.blake2b(data[at : at + LENGTH], digest_size=16).digest(), place) is place:
                            continue
                        if runs and runs[-1][0] == doc_id and runs[-1][1] + runs[-1][2] - LENGTH + 1 == at:
                            runs[-1][2] += 1
                        else:
                            runs.append([doc_id, at, LENGTH])
            rows = [(None, *run) for run in runs] + [(digest, *place, LENGTH) for digest, place in first.items()]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int32(), pa.int32()))], ["digest", "doc_id", "start", "length"]
            )

    found = staged(texts.mapInArrow(reduced, "digest binary, doc_id long, start int, length int"), "crowded-windows")
    windows = found.where("digest IS NOT NULL")
    first = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("r")).select("r.*")
    return found.where("digest IS NULL").drop("digest").union(windows.join(first, ["doc_id", "start"], "left_anti").select("doc_id", "start", "length"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, length) of bytes covered by 100-byte strings that also start in a smaller doc_id, or earlier in the same text.

    ``docs``: doc_id (not NULL, unique), text. Spans can overlap.
    """
    by_anchor = Window.partitionBy("anchor")
    in_order = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    rows = (
        _stretch_rows(docs)
        .withColumn("members", F.count("*").over(by_anchor))
        .where("known OR members > 1")
        .withColumn("varied", F.min("content").over(by_anchor) != F.max("content").over(by_anchor))
        .withColumn("copy", F.col("known") | F.coalesce(F.lag("content").over(in_order) == F.col("content"), F.lit(False)))
        .where("copy OR varied")
    )
    rows = staged(rows.select("doc_id", "start", "length", "anchor", "members", "copy"), "stretches")
    repeated = rows.where("copy").select("doc_id", "start", F.col("length").cast("int"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["wanted"]):
                data = text.as_buffer().to_pybytes()
                out += [(w["anchor"], doc_id, w["start"], data[w["start"] : w["start"] + w["length"]]) for w in wanted.as_py()]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["anchor", "doc_id", "start", "bytes"]
            )

    def with_texts(stretches: DataFrame, name: str) -> DataFrame:
        wanted = staged(stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("wanted")), name)
        return likely_in(docs, wanted.select("doc_id")).join(wanted, "doc_id").select("doc_id", "text", "wanted")

    few = with_texts(rows.where(~F.col("copy") & (F.col("members") <= CROWDED)), "wanted-stretches")
    repeated = repeated.union(_merged_spans(few.mapInArrow(cut_out, "anchor long, doc_id long, start int, bytes binary")))
    crowded = rows.where(~F.col("copy") & (F.col("members") > CROWDED))
    return repeated if crowded.isEmpty() else repeated.union(_crowded_spans(with_texts(crowded, "crowded-stretches")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove repeated text; returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the bytes that stay).

    Strings are compared in the input, not in what is left. A NULL text counts
    as empty. Rows without an id stay whole and make nothing else repeated.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs.where("doc_id IS NOT NULL"))
    by_doc = staged(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans")), "repeated-spans")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, gone, runs, done, kept = text.as_buffer().to_pybytes(), 0, 0, 0, []
                if spans.is_valid:
                    values = spans.values
                    start = values.field("start").to_numpy()
                    end = np.minimum(start + values.field("length").to_numpy(), len(data))
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(end[order])
                    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                    for a, b in zip(start[first].tolist(), reach[np.append(first[1:], len(start)) - 1].tolist()):
                        kept.append(data[done:a])
                        gone, runs, done = gone + b - a, runs + 1, b
                kept.append(data[done:])
                out.append((len(data), gone, runs, b"".join(kept)))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    ids = by_doc.select("doc_id")
    untouched = likely_in(docs, ids, otherwise=True).withColumn("spans", F.lit(None).cast(by_doc.schema["spans"].dataType))
    return likely_in(docs, ids).join(by_doc, "doc_id", "left").select("doc_id", "text", "spans").union(untouched).mapInArrow(
        removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
