"""Cleansing operators: prefixes, NULL defaults, NULL counts, audit columns.

Each operator is one projection or one aggregation over all columns, so a
table of N columns costs one pass, not N.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import AUDIT_COLUMNS, table_prefix
from strata.functions.sql import fill_literal, ident, text


def prefix_map(columns: list[str], prefix: str) -> list[tuple[str, str]]:
    """(column, prefixed name) pairs; renaming is simultaneous and must stay unique."""
    if not prefix:
        raise ValueError("an empty prefix is not allowed")
    pairs = [(c, prefix + c) for c in columns]
    targets = [p for _, p in pairs]
    dupes = sorted({t for t in targets if targets.count(t) > 1})
    if dupes:
        raise ValueError(f"prefixing gives duplicate column names: {dupes}")
    return pairs


def prefix_columns(df: DataFrame, table_name: str | None = None, prefix: str | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename every column (except ``keep``) to ``prefix + name`` in one projection.

    The prefix is given, or derived from ``table_name`` (its capitals,
    lower-cased, then ``_``).
    """
    if prefix is None:
        if table_name is None:
            raise ValueError("give a table name or an explicit prefix")
        prefix = table_prefix(table_name)
    columns = df.columns
    pairs = dict(prefix_map([c for c in columns if c not in keep], prefix))
    return df.selectExpr(*[f"{ident(c)} AS {ident(pairs.get(c, c))}" for c in columns])


def fill_nulls(df: DataFrame, skip: tuple[str, ...] = (), overrides: dict[str, Column] | None = None) -> DataFrame:
    """Replace NULLs with the default of each column's type, keeping every type.

    Text -> 'NA'; integers of any width and decimals -> -1; timestamps and
    dates -> 1900-01-01 00:00:00. Booleans, floats, doubles and nested types
    keep NULL; empty text and NaN are values and stay. Idempotent.
    """
    overrides = overrides or {}
    if overrides:
        out = []
        for f in df.schema.fields:
            c = F.col(ident(f.name))
            default = None if f.name in skip else fill_literal(f.dataType)
            if f.name in overrides:
                out.append(F.coalesce(c, overrides[f.name]).alias(f.name))
            else:
                out.append((F.coalesce(c, F.expr(default)) if default else c).alias(f.name))
        return df.select(*out)
    exprs = []
    for f in df.schema.fields:
        default = None if f.name in skip else fill_literal(f.dataType)
        q = ident(f.name)
        exprs.append(f"coalesce({q}, {default}) AS {q}" if default else q)
    return df.selectExpr(*exprs)


def _unpivot_counts(row_agg: DataFrame, names: list[str], value_name: str) -> DataFrame:
    pairs = ", ".join(f"named_struct('column_name', {text(n)}, {text(value_name)}, {ident(n)})" for n in names)
    return row_agg.selectExpr(f"inline(array({pairs}))")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, null_count (one aggregation for all columns)."""
    names = df.columns
    agg = df.selectExpr(*[f"count_if({ident(n)} IS NULL) AS {ident(n)}" for n in names])
    return _unpivot_counts(agg, names, "null_count")


def residual_nulls(df: DataFrame) -> DataFrame:
    """Columns that still hold NULLs after :func:`fill_nulls`, with their counts."""
    return null_counts(fill_nulls(df)).where(F.col("null_count") > 0)


def with_audit_columns(df: DataFrame, user: str, load_ts: dt.datetime | Column) -> DataFrame:
    """Append created_by/created_date/last_updated_by/last_updated_date for a fresh insert."""
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast(T.TimestampType())
    return df.select(
        "*",
        F.lit(user).alias(AUDIT_COLUMNS[0]),
        ts.alias(AUDIT_COLUMNS[1]),
        F.lit(user).alias(AUDIT_COLUMNS[2]),
        ts.alias(AUDIT_COLUMNS[3]),
    )
