"""Column profiles: min, max, distinct and NULL counts, and moments of numeric columns.

All columns of a table are profiled by ONE aggregation (optionally grouped,
for example by source and load date), then unpivoted to one row per column.
That is one scan per profile however many columns the table has.

Classes by type:

- numeric (integers of any width, decimals, floats, doubles): values cast to
  double give min, max, mean, sample standard deviation and sum;
- temporal (timestamps, dates): values cast to their UTC date, min and max
  as ``yyyy-MM-dd``;
- other (text, booleans, ...): raw values, min and max in code point order.

``distinct_count`` counts distinct non-NULL values after that cast: exactly,
or (``exact=False``) with a theta sketch that is exact up to 4,096 distinct
values and within about 2% above that, for single-pass profiles of very
large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.sql import ident, text

PROFILE_COLUMNS = (
    "column_name",
    "min_value",
    "max_value",
    "distinct_count",
    "null_count",
    "std_dev",
    "mean_value",
    "sum_value",
)

# Nominal entries (log2) of the theta sketch: exact below 2**12 distinct values.
THETA_LG_NOM_ENTRIES = 12

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
_TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)


def profile_class(dtype: T.DataType) -> str:
    if isinstance(dtype, _NUMERIC):
        return "numeric"
    if isinstance(dtype, _TEMPORAL):
        return "temporal"
    return "other"


def class_value(name: str, dtype: T.DataType) -> str:
    """SQL of the value a column is profiled on: double, UTC date, or the raw value."""
    q = ident(name)
    kind = profile_class(dtype)
    if kind == "numeric":
        # Adding 0.0 turns -0.0 into 0.0, so both count as one value.
        return f"(CAST({q} AS DOUBLE) + 0.0D)"
    if kind == "temporal":
        return f"to_date({q})"
    orderable = isinstance(dtype, (T.StringType, T.BooleanType, T.BinaryType, T.VarcharType, T.CharType))
    return q if orderable else f"to_json({q})"


def sketch_input(x: str, dtype: T.DataType) -> str:
    """SQL of what a theta sketch counts for a profiled value; text gets a first character, as sketches skip empty text."""
    kind = profile_class(dtype)
    if kind == "numeric":
        return x
    if kind == "temporal":
        return f"unix_date({x})"
    return f"concat('=', CAST({x} AS STRING))"


def _column_stats(name: str, dtype: T.DataType, exact: bool, null_flag: str | None) -> str:
    """SQL of one aggregate struct holding a column's statistics."""
    q = ident(name)
    x = class_value(name, dtype)
    kind = profile_class(dtype)
    if kind == "numeric":
        mn, mx = f"CAST(min({x}) AS STRING)", f"CAST(max({x}) AS STRING)"
        std, mean, total = f"stddev_samp({x})", f"avg({x})", f"sum({x})"
    elif kind == "temporal":
        mn, mx = f"date_format(min({x}), 'yyyy-MM-dd')", f"date_format(max({x}), 'yyyy-MM-dd')"
        std = mean = total = "NULL"
    else:
        # Spark compares text by its UTF-8 bytes, which is code point order.
        mn, mx = f"CAST(min({x}) AS STRING)", f"CAST(max({x}) AS STRING)"
        std = mean = total = "NULL"
    fields = [
        f"'column_name', {text(name)}",
        f"'min_value', {mn}",
        f"'max_value', {mx}",
        f"'null_count', count_if({q} IS NULL)",
        f"'std_dev', CAST({std} AS DOUBLE)",
        f"'mean_value', CAST({mean} AS DOUBLE)",
        f"'sum_value', CAST({total} AS DOUBLE)",
    ]
    if not exact:
        sketch = f"theta_sketch_agg({sketch_input(x, dtype)}, {THETA_LG_NOM_ENTRIES})"
        fields.append(f"'distinct_count', CAST(coalesce(theta_sketch_estimate({sketch}), 0) AS BIGINT)")
    if null_flag is not None:
        fields.append(f"'null_count_before_fill', count_if({ident(null_flag)})")
    return f"named_struct({', '.join(fields)})"


def exact_distinct_counts(df: DataFrame, columns: list[str], group_by: list[str] = (),
                          dtypes: dict[str, T.DataType] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column (and group), after the class cast.

    Values are unpivoted to (group, column_name, value) and de-duplicated by
    a hash aggregation that is combined map-side, then counted per column:
    two hash aggregations instead of one aggregation per column.
    """
    group_by = list(group_by)
    dtypes = dtypes or {f.name: f.dataType for f in df.schema.fields}
    pairs = ", ".join(
        f"named_struct('column_name', {text(c)}, '_v', CAST({class_value(c, dtypes[c])} AS STRING))" for c in columns
    )
    long = df.selectExpr(*[ident(g) for g in group_by], f"inline(array({pairs}))").where(F.col("_v").isNotNull())
    return (
        long.distinct()
        .groupBy(*group_by, "column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    )


def profile(
    df: DataFrame,
    columns: list[str] | None = None,
    group_by: list[str] = (),
    exact: bool = True,
    null_flags: dict[str, str] | None = None,
) -> DataFrame:
    """Profile ``columns`` (default: all but ``group_by``).

    Min, max, NULL counts and moments of every column come from one
    aggregation; exact distinct counts from one more (see
    :func:`exact_distinct_counts`), sketch-based ones from the first.
    ``null_flags`` maps a column to a boolean column marking rows where it was
    NULL before some transformation (for example the NULL fill); their counts
    are returned as ``null_count_before_fill``.
    """
    group_by = list(group_by)
    null_flags = null_flags or {}
    flag_cols = set(null_flags.values())
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    columns = list(columns if columns is not None else [c for c in dtypes if c not in group_by and c not in flag_cols])
    structs = [
        F.expr(_column_stats(c, dtypes[c], exact, null_flags.get(c))).alias(f"_p{i}")
        for i, c in enumerate(columns)
    ]
    agg = df.groupBy(*group_by).agg(*structs) if group_by else df.agg(*structs)
    stats = agg.selectExpr(
        *[ident(g) for g in group_by], f"inline(array({', '.join(f'_p{i}' for i in range(len(columns)))}))"
    )
    if exact:
        counts = exact_distinct_counts(df, columns, group_by, dtypes)
        stats = stats.join(counts, [*group_by, "column_name"], "left").withColumn(
            "distinct_count", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint")
        )
    order = [*group_by, *PROFILE_COLUMNS]
    if null_flags:
        order.append("null_count_before_fill")
    return stats.select(*order)


def profile_before_fill(rows: DataFrame, fill, group_by: list[str] = (), exact: bool = True) -> DataFrame:
    """Profile ``fill(rows)`` and also count each column's NULLs before the fill, in one pass.

    ``fill`` is a DataFrame -> DataFrame function that keeps column names
    (such as :func:`strata.operators.cleanse.fill_nulls`).
    """
    group_by = list(group_by)
    data = [c for c in rows.columns if c not in group_by]
    flagged = rows.selectExpr(
        "*", *[f"{ident(c)} IS NULL AS _null_before_{i}" for i, c in enumerate(data)]
    )
    flags = {c: f"_null_before_{i}" for i, c in enumerate(data)}
    filled = fill(flagged)
    return profile(filled, data, group_by=group_by, exact=exact, null_flags=flags)
