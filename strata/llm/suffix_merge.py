"""Merging of Burrows-Wheeler transforms by refining how their rows interleave.

The symbols are grams of ten bytes. A suffix that starts at byte p reads the
grams at p, p + 10, p + 20, ..., so a transform has one row for every byte
position and ten symbols stand for a common prefix of 100 bytes.

A transform lists, for every suffix in sorted order, the gram before it. Two of
them merge without comparing suffixes: begin with all rows of the first before
all of the second, then deal the rows, again and again, to the places that
their grams determine. After t rounds the rows are ordered by t grams, and rows
that are still together share those grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from strata.llm.bytetext import RunHashes

GRAM = 10


@dataclass
class Transform:
    """Rows in suffix order: where each suffix starts, and the id of the gram before it (-1: none). The first ``ends`` rows are empty suffixes."""

    starts: np.ndarray
    before: np.ndarray
    ends: int


def gram_ids(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 40-bit hash of the gram at each position of the texts laid end to end; positions are shifted by one per text, to have one for its end.

    -1 where fewer than ten bytes are left.
    """
    out = np.full(len(data) + len(offsets) - 1, -1, np.int64)
    hashes = (RunHashes(data).windows(GRAM) >> np.uint64(24)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + GRAM <= offsets[1:][text])
    out[at + text[at]] = hashes[at]
    return out


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """The stable order of non-negative keys of so many bits; sorts keys and places as single numbers where they fit."""
    low = len(keys).bit_length()
    if bits + low > 63:
        return np.argsort(keys, kind="stable")
    packed = keys << low | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << low) - 1)


def transform(grams: np.ndarray, first: int, end: int, text_starts: np.ndarray) -> Transform:
    """The transform of the texts at positions ``first`` to ``end``; built by doubling the sorted prefix."""
    own = grams[first:end]
    n = len(own)
    empty = own < 0
    ends = int(empty.sum())
    inner = np.flatnonzero(~empty)
    order = inner[_order(own[inner], 40)]
    new = np.ones(len(order), np.int64)
    new[1:] = own[order][1:] != own[order][:-1]
    rank = np.cumsum(empty) - 1  # every text end is a symbol of its own, so no two suffixes are equal
    rank[order] = ends - 1 + np.cumsum(new)
    order, step = np.concatenate([np.flatnonzero(empty), order]), GRAM
    while n and rank[order[-1]] < n - 1:
        keys = rank * n
        keys[: n - step] += rank[step:]  # a suffix that ends within the step has a rank of its own already
        order = _order(keys, 2 * n.bit_length())
        new = np.zeros(n, np.int64)
        new[1:] = keys[order][1:] != keys[order][:-1]
        rank[order] = np.cumsum(new)
        step *= 2
    before = np.full(n, -1, np.int64)
    text = text_starts[np.searchsorted(text_starts, np.arange(first, end), "right") - 1] - first
    inside = np.flatnonzero(np.arange(n) - GRAM >= text)
    before[inside] = own[inside - GRAM]
    return Transform(order + first, before[order], ends)


def merge(a: Transform, b: Transform, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two transforms by their first ``depth`` grams.

    Returns where the suffixes of both start, in that order, and for each the
    number of its group of equal prefixes.
    """
    n, ends = len(a.starts) + len(b.starts), a.ends + b.ends
    from_b = np.repeat([False, True], [len(a.starts), len(b.starts)])
    group = np.zeros(n, np.int64)
    for _ in range(depth):
        before = _interleaved(a.before, b.before, from_b)
        inner = np.flatnonzero(before >= 0)
        order = inner[_order(before[inner], 40)]
        symbol, old = before[order], group[order]
        new = np.ones(len(order), np.int64)
        new[1:] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        from_b = np.concatenate([np.repeat([False, True], [a.ends, b.ends]), from_b[order]])
        group = np.concatenate([np.arange(ends), ends - 1 + np.cumsum(new)])
    return _interleaved(a.starts, b.starts, from_b), group


def _interleaved(a: np.ndarray, b: np.ndarray, from_b: np.ndarray) -> np.ndarray:
    out = np.empty(len(from_b), a.dtype)
    out[~from_b], out[from_b] = a, b
    return out


def equal_prefixes(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes of many short texts by their first ``depth`` grams.

    Returns (position, group) of every suffix that long, positions in ``data``;
    groups are in ascending order. The texts are cut into two shards, whose
    transforms are merged.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_ids(data, offsets)
    text_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    middle = int(text_starts[(len(offsets) - 1) // 2])
    starts, groups = merge(transform(grams, 0, middle, text_starts), transform(grams, middle, len(grams), text_starts), depth)
    text = np.searchsorted(text_starts, starts, "right") - 1
    positions = starts - text
    long = positions + depth * GRAM <= offsets[1:][text]
    return positions[long], groups[long]
