"""SQL-text builders for expressions repeated over every column of a table.

Building one SQL expression string per column and handing it to Spark in a
single ``selectExpr``/``agg`` call keeps driver-side plan construction fast
on wide tables; the resulting plan is the same as with Column objects.
"""

from __future__ import annotations

from pyspark.sql import types as T


def ident(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fill_literal(dtype: T.DataType) -> str | None:
    """SQL literal of the NULL default of ``dtype`` (None: keep NULL)."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "'NA'"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"CAST(-1 AS {dtype.simpleString()})"
    if isinstance(dtype, T.DecimalType):
        if dtype.precision - dtype.scale < 1:
            return None
        return f"CAST(-1 AS {dtype.simpleString()})"
    if isinstance(dtype, T.TimestampType):
        return "TIMESTAMP'1900-01-01 00:00:00'"
    if isinstance(dtype, T.TimestampNTZType):
        return "TIMESTAMP_NTZ'1900-01-01 00:00:00'"
    if isinstance(dtype, T.DateType):
        return "DATE'1900-01-01'"
    return None
