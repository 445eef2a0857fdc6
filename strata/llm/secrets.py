"""Secret scans that link the parts of multipart credentials.

Strong patterns (assignments of passwords and tokens, access key ids, long
hexadecimal runs) are reported wherever they stand. Weak candidates, such as a
bare random-looking word, are reported only when complementary parts, an access
identifier and a secret or an endpoint, lie close by in the same paragraph.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

_FLAGS = re.ASCII | re.IGNORECASE
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _FLAGS)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
#: The order of kinds that start at the same place; the first three are the strong ones.
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")
STRONG_KINDS = KINDS[:3]

#: Weak parts. account: who signs in; key: a word of 20 or more characters that mixes digits and both cases; endpoint: where to.
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", _FLAGS)
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,60}[0-9])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]{4,}", _FLAGS)
PARAGRAPH = re.compile(r"\n[^\S\n]*\n")
#: Parts further apart than this many characters don't belong together.
REACH = 300

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the strong patterns, in code points."""
    out = [("assign", m.start(), m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in ACCESS_ID.finditer(text)]
    return out + [("hex", *m.span()) for m in HEX_RUN.finditer(text)]


def linked_spans(text: str, strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Weak parts that complementary parts of their paragraph confirm.

    An account or endpoint counts beside a secret (a strong assignment or hex
    run, or a key-like word); a key-like word counts beside an access id, an
    account or an endpoint. Parts are joined by the distance of their
    intervals, each with its nearest neighbour on either side, so a text with
    very many parts takes time in proportion to them.
    """
    taken = sorted((a, b) for _, a, b in strong)
    free = lambda a, b: not any(x < b and a < y for x, y in taken[max(0, bisect_left(taken, (a,)) - 1) : bisect_left(taken, (b,))])
    weak = [("account", *m.span()) for m in ACCOUNT.finditer(text)] if "=" in text or ":" in text else []
    weak += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    if not weak and not any(kind == "access" for kind, _, _ in strong):
        return []  # a key-like word has nothing to complement
    covered = sorted(x[1:] for x in weak)
    for m in KEY.finditer(text):
        a, b = m.span()
        at = bisect_left(covered, (b,))
        if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and free(a, b) and not any(x < b and a < y for x, y in covered[max(0, at - 2) : at]):
            weak.append(("key", a, b))
    breaks = [m.start() for m in PARAGRAPH.finditer(text)]
    secrets = sorted((a, b) for kind, a, b in strong + weak if kind in ("assign", "hex", "key"))
    identifiers = sorted((a, b) for kind, a, b in strong + weak if kind in ("access", "account", "endpoint"))

    def near(a: int, b: int, others: list[tuple[int, int]]) -> bool:
        at = bisect_left(others, (a,))
        for x, y in others[max(0, at - 1) : at + 1]:
            gap = max(x - b, a - y)
            if gap <= REACH and bisect_left(breaks, min(a, x)) == bisect_left(breaks, max(a, x)):
                return True
        return False

    return [(kind, a, b) for kind, a, b in weak if free(a, b) and near(a, b, identifiers if kind == "key" else secrets)]


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text by start, then in the order of KINDS; none where it is NULL or empty."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong), key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str | None:
    """The text with every stretch that spans cover replaced by ``mark``."""
    if not spans:
        return text
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans`` (kind, start, end; code points, end exclusive) to every row."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(v.as_py())] for v in batch[text_column]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, _ARROW_SPANS)], [*batch.schema.names, "spans"])

    return docs.mapInArrow(scanned, StructType([*docs.schema, StructField("spans", SPANS)]))


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with all secrets of the text replaced by ``[secret]``."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redacted(t, find_spans(t)) for t in (v.as_py() for v in batch[text_column])], pa.string())
            at = batch.schema.get_field_index(text_column)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], batch.schema.names)

    return docs.mapInArrow(cleaned, docs.schema)


def span_digest(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of the given kinds as text: kind:start:end, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
