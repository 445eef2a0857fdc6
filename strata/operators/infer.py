"""Type inference for text columns, typed casting and the quarantine of rows that do not fit.

Inference reads every value (not a sample) in one aggregation for all
columns: per column a handful of booleans and maxima, so the state per task
is constant whatever the data size. Only the result, one short type name per
column, reaches the driver, where it becomes the cast expressions.

Rules, per column, after trimming edge white space and skipping NULLs:

1. every value matches ``-?\\d+``: ``int`` if all fit in 32 bits, else
   ``bigint`` if all fit in 64 bits, else the decimal rule;
2. every value matches ``-?\\d+(\\.\\d+)?``: ``decimal(p,s)`` with
   s = max(2, longest fraction), p = max(18, most integer digits + s);
   ``string`` if p > 38;
3. every value matches ``\\d{4}-\\d{2}-\\d{2}(\\s+\\d{2}:\\d{2}:\\d{2})?``:
   ``timestamp`` (invalid dates such as 1980-13-45 still give timestamp;
   their rows are quarantined by the cast);
4. otherwise, or when every value is NULL: ``string``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import collapse_space_runs, is_blank, strip_edges

# Whole-value patterns of the inferable types.
INT_PATTERN = r"^-?\d+$"
DECIMAL_PATTERN = r"^-?\d+(\.\d+)?$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(\s+\d{2}:\d{2}:\d{2})?$"
DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

MIN_PRECISION = 18
MIN_SCALE = 2
MAX_PRECISION = 38


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _column_stats(name: str) -> Column:
    t = strip_edges(_q(name))
    return F.struct(
        F.count(t).alias("n"),
        F.bool_and(t.rlike(INT_PATTERN)).alias("all_int"),
        F.bool_and(F.when(t.isNotNull(), t.try_cast("int").isNotNull())).alias("fits_int"),
        F.bool_and(F.when(t.isNotNull(), t.try_cast("bigint").isNotNull())).alias("fits_long"),
        F.bool_and(t.rlike(DECIMAL_PATTERN)).alias("all_dec"),
        F.max(F.length(F.regexp_extract(t, r"^-?(\d*)", 1))).alias("int_digits"),
        F.max(F.length(F.regexp_extract(t, r"\.(\d+)$", 1))).alias("frac_digits"),
        F.bool_and(t.rlike(TIMESTAMP_PATTERN)).alias("all_ts"),
    ).alias(name)


def _type_from_stats(s: Column) -> Column:
    scale = F.greatest(F.lit(MIN_SCALE), F.coalesce(s["frac_digits"], F.lit(0)))
    precision = F.greatest(F.lit(MIN_PRECISION), s["int_digits"] + scale)
    decimal = F.concat(F.lit("decimal("), precision.cast("string"), F.lit(","), scale.cast("string"), F.lit(")"))
    return (
        F.when(s["n"] == 0, F.lit("string"))
        .when(s["all_int"] & s["fits_int"], F.lit("int"))
        .when(s["all_int"] & s["fits_long"], F.lit("bigint"))
        .when(s["all_dec"] & (precision <= MAX_PRECISION), decimal)
        .when(s["all_dec"], F.lit("string"))
        .when(s["all_ts"], F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def infer_types(df: DataFrame, columns: list[str] | None = None, group_by: list[str] = ()) -> DataFrame:
    """Inferred type per column (and per group): [group_by...], column_name, inferred_type.

    One aggregation over all columns; with ``group_by`` the same rules are
    applied to each group separately (for example to each daily batch).
    """
    columns = list(columns if columns is not None else [c for c in df.columns if c not in group_by])
    stats = [_column_stats(c) for c in columns]
    agg = df.groupBy(*group_by).agg(*stats) if group_by else df.agg(*stats)
    per_column = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _type_from_stats(F.col(f"`{c}`")).alias("inferred_type")) for c in columns]
    )
    return agg.select(*group_by, F.inline(per_column))


def collect_types(inferred: DataFrame) -> dict[str, str]:
    """Bring the (one row per column) inference result to the driver as a dict."""
    return {r["column_name"]: r["inferred_type"] for r in inferred.collect()}


def _typed_value(raw: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, is_valid) for a raw text value and an inferred type."""
    t = strip_edges(raw)
    if type_name == "string":
        return raw, F.lit(True)
    if type_name in ("int", "bigint"):
        v = t.try_cast(type_name)
        ok = t.rlike(INT_PATTERN) & v.isNotNull()
    elif type_name.startswith("decimal"):
        v = t.try_cast(type_name)
        ok = t.rlike(DECIMAL_PATTERN) & v.isNotNull()
    elif type_name == "timestamp":
        norm = collapse_space_runs(t)
        v = F.when(
            norm.rlike(DATE_ONLY_PATTERN), F.try_to_timestamp(norm, F.lit("yyyy-MM-dd"))
        ).otherwise(F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss")))
        ok = t.rlike(TIMESTAMP_PATTERN) & v.isNotNull()
    else:
        raise ValueError(f"unsupported inferred type {type_name!r}")
    return v, raw.isNull() | ok


def cast_with_check(df: DataFrame, types: dict[str, str], key_columns: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns plus ``bad_column``, in one projection.

    ``bad_column`` is NULL for a row that fits: the first key column that is
    NULL or blank, else the first column (in table order) whose non-NULL value
    fails its type's pattern or is not a valid value. Columns absent from
    ``types`` pass through. Raw values are kept in ``_raw`` for quarantine.
    """
    typed, checks = [], []
    for k in key_columns:
        checks.append(F.when(is_blank(_q(k)), F.lit(k)))
    for c in df.columns:
        if c in types:
            v, ok = _typed_value(_q(c), types[c])
            typed.append(v.alias(c))
            checks.append(F.when(~ok, F.lit(c)))
        else:
            typed.append(_q(c))
    bad = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    raw = F.struct(*[_q(c) for c in df.columns])
    return df.select(*typed, bad.alias("bad_column"), raw.alias("_raw"))


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Rows of :func:`cast_with_check` that fit, typed, without the check columns."""
    return checked.where(F.col("bad_column").isNull()).drop("bad_column", "_raw")


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Rows of :func:`cast_with_check` that do not fit, as read, with ``bad_column``."""
    return checked.where(F.col("bad_column").isNotNull()).select("_raw.*", "bad_column")


def distinct_sample(df: DataFrame, columns: list[str], n: int = 100) -> DataFrame:
    """Up to ``n`` distinct non-NULL values per column, the smallest in code point order.

    Values are unpivoted to (column_name, value), de-duplicated (combined
    map-side) and ranked per column; only ``n`` rows per column survive.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    # Spark compares text by its UTF-8 bytes, which is code point order. The
    # rank filter lets Spark keep only the first n per column in each map
    # task before the shuffle, so no task ever ranks a whole column.
    w = Window.partitionBy("column_name").orderBy("value")
    return long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
