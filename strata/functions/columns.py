"""Small column helpers: prefixes, NULL defaults, durations, text clean-up."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default that replaces NULL, by type: text, whole numbers and decimals,
# timestamps and dates. Booleans, floats, doubles, binary and nested types
# keep their NULLs.
NULL_TEXT = "NA"
NULL_NUMBER = -1
NULL_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)
NULL_DATE = dt.date(1900, 1, 1)

AUDIT_COLUMNS = ("created_by", "created_date", "last_updated_by", "last_updated_date")


def table_prefix(name: str) -> str:
    """Column prefix of a table: its ASCII capitals, lower-cased, then ``_``.

    ``SalesOrderHeader`` gives ``soh_``. A name without capitals has no
    prefix and is rejected, since renaming would produce ``_col``.
    """
    letters = re.sub(r"[^A-Z]", "", name or "")
    if not letters:
        raise ValueError(f"table name {name!r} has no capital letters to form a prefix")
    return letters.lower() + "_"


def table_prefix_col(name: Column) -> Column:
    """Column form of :func:`table_prefix`; NULL when there is no capital."""
    letters = F.regexp_replace(name, r"[^A-Z]", "")
    return F.when(F.length(letters) > 0, F.concat(F.lower(letters), F.lit("_")))


def fill_value(dtype: T.DataType) -> Column | None:
    """Literal that replaces NULL in a column of ``dtype``, or None to keep NULL."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return F.lit(NULL_TEXT)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(NULL_NUMBER).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        if dtype.precision - dtype.scale < 1:
            return None  # decimal(p, p) cannot hold -1
        return F.lit(Decimal(NULL_NUMBER)).cast(dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(NULL_TIME).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit(NULL_DATE)
    return None


def filled(c: Column, dtype: T.DataType) -> Column:
    """``c`` with NULL replaced by the default of its type (if it has one)."""
    default = fill_value(dtype)
    return c if default is None else F.coalesce(c, default)


def truncated_seconds_between(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``, as int.

    00:00:00.900 -> 00:00:01.100 is 1; 00:00:00.100 -> 00:00:00.900 is 0;
    negative when the end precedes the start; NULL if either is NULL.
    """
    s = F.date_trunc("second", start)
    e = F.date_trunc("second", end)
    return (F.unix_seconds(e) - F.unix_seconds(s)).cast("int")


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_space_runs(c: Column) -> Column:
    """Replace each run of white space by one space."""
    return F.regexp_replace(c, r"\s+", " ")


def is_blank(c: Column) -> Column:
    """True when NULL or only white space."""
    return c.isNull() | (strip_edges(c) == "")
