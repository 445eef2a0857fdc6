"""Column profiles that can be added up: one partial profile per batch, united into the profile of any range.

A partial profile holds what unites without the rows: counts, sums, extremes and
a theta sketch of the distinct values. The profile of all batches up to a date
is then a running union over the stored partials, whose number follows the
batches and columns, never the rows. Classes of types and the values that
count are those of :mod:`strata.operators.profile`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.sql import ident, text
from strata.operators.profile import THETA_LG_NOM_ENTRIES, class_value, profile_class, sketch_input

PARTIAL_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, low_number double, high_number double, "
    "total double, low_text string, high_text string, sketch binary"
)


def _partial(name: str, dtype: T.DataType) -> str:
    """SQL of the aggregate struct of one column, in the order of ``PARTIAL_SCHEMA``."""
    x = class_value(name, dtype)
    number, shown = "CAST(NULL AS DOUBLE)", "CAST(NULL AS STRING)"
    if profile_class(dtype) == "numeric":
        values = [f"min({x})", f"max({x})", f"sum({x})", shown, shown]
    else:
        # Dates as yyyy-MM-dd and text both order by their characters.
        values = [number, number, number, f"min(CAST({x} AS STRING))", f"max(CAST({x} AS STRING))"]
    fields = ["low_number", "high_number", "total", "low_text", "high_text"]
    return (
        f"named_struct('column_name', {text(name)}, 'row_count', count(1), 'null_count', count_if({ident(name)} IS NULL), "
        + ", ".join(f"'{f}', {v}" for f, v in zip(fields, values))
        + f", 'sketch', theta_sketch_agg({sketch_input(x, dtype)}, {THETA_LG_NOM_ENTRIES}))"
    )


def partial_profiles(rows: DataFrame, group_by: list[str]) -> DataFrame:
    """One partial profile per group and column, from one aggregation over ``rows``."""
    columns = [f for f in rows.schema.fields if f.name not in group_by]
    structs = [F.expr(_partial(f.name, f.dataType)).alias(f"_p{i}") for i, f in enumerate(columns)]
    inlined = f"inline(array({', '.join(f'_p{i}' for i in range(len(columns)))}))"
    return rows.groupBy(*group_by).agg(*structs).selectExpr(*map(ident, group_by), inlined)


def running_profiles(partials: DataFrame, series: list[str], order: str) -> DataFrame:
    """For every partial, the profile of all rows up to and including it.

    ``series`` (with the column's name) tells which partials belong together,
    ``order`` their order. Distinct counts are exact up to 4,096 values and
    within about 2% above. A column without values has NULL extremes and mean.
    """
    so_far = Window.partitionBy(*series, "column_name").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    union = F.expr(f"theta_union_agg(sketch, {THETA_LG_NOM_ENTRIES})").over(so_far)
    united = partials.select(
        *series, order, "column_name",
        *[F.sum(c).over(so_far).alias(c) for c in ("row_count", "null_count", "total")],
        *[F.min(c).over(so_far).alias(c) for c in ("low_number", "low_text")],
        *[F.max(c).over(so_far).alias(c) for c in ("high_number", "high_text")],
        union.alias("sketch"),
    )
    return united.select(
        *series, order, "column_name", "row_count", "null_count",
        F.expr("CAST(theta_sketch_estimate(sketch) AS BIGINT)").alias("distinct_count"),
        F.coalesce(F.col("low_number").cast("string"), "low_text").alias("min_value"),
        F.coalesce(F.col("high_number").cast("string"), "high_text").alias("max_value"),
        F.try_divide("total", F.col("row_count") - F.col("null_count")).alias("mean_value"),
    )
