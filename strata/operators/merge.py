"""Keyed merge (type-1 upsert) with audit columns.

A silver table is the result of applying extract batches one after another:
a key present in a batch takes all its data columns from that batch (even if
older or unchanged) and keeps its ``created_*``; a new key is inserted with
``created_* = last_updated_* = this load``; nothing is deleted.

Applying batches in order is the same as one keyed aggregation over the
target and all batches together: per key, the data of the row with the
latest load time (ties inside a batch broken by the order column, then by
the row itself) and the earliest creation. That aggregation

- needs one shuffle on the key, however many batches are merged;
- is combined map-side, so a key holding a third of all rows is reduced in
  every map task before the shuffle and never lands whole in one task;
- gives the same result for any grouping or order of the batches, so a
  replayed or resumed load cannot apply a batch twice or out of order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import AUDIT_COLUMNS
from strata.functions.sql import ident, text

_TS = "_load_ts"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (NULL lowest).

    Rows tied on ``order_by`` are decided by the whole row, so the result is
    deterministic. Exact repeated rows collapse into one.
    """
    columns = df.columns
    data = [c for c in columns if c not in keys]
    fields = [f"'_k{i}', {ident(o)}" for i, o in enumerate(order_by)] + [f"{text(c)}, {ident(c)}" for c in data]
    winner = F.expr(f"max(named_struct({', '.join(fields)}))").alias("_w")
    grouped = df.groupBy(*[_q(k) for k in keys]).agg(winner)
    return grouped.selectExpr(*[ident(c) if c in keys else f"_w.{ident(c)} AS {ident(c)}" for c in columns])


def merge_batches(
    target: DataFrame | None,
    batches: DataFrame,
    keys: list[str],
    *,
    load_ts: str,
    order_by: list[str] = (),
    user: str,
    allow_new_columns: bool = False,
) -> DataFrame:
    """Merge any number of batches into ``target`` by ``keys``.

    ``batches`` holds data rows plus a ``load_ts`` column (the load time of
    the batch each row belongs to). ``target`` (or None for a first load)
    holds the data columns plus the four audit columns. Within one batch the
    row with the greatest ``order_by`` wins.

    Columns that only the target has keep the target's values; new keys get
    NULL there.
    """
    data = [c for c in batches.columns if c != load_ts]
    missing = [k for k in keys if k not in data]
    if not keys or missing:
        raise ValueError(f"merge keys missing or empty: {missing or keys}")
    kept: list[str] = []
    if target is not None:
        target_data = [c for c in target.columns if c not in AUDIT_COLUMNS]
        new_cols = [c for c in data if c not in target_data]
        if new_cols and not allow_new_columns:
            raise ValueError(f"batch adds columns not in the target: {new_cols}")
        kept = [c for c in target_data if c not in data]
        for c in new_cols:
            target = target.withColumn(c, F.lit(None).cast(batches.schema[c].dataType))

    non_keys = [c for c in data if c not in keys]
    order_fields = [f"'_k{i}', {ident(o)}" for i, o in enumerate(order_by)]
    data_fields = [f"{text(c)}, {ident(c)}" for c in non_keys]

    target_only = f"named_struct({', '.join(f'{text(c)}, {ident(c)}' for c in kept)})" if kept else "CAST(NULL AS STRING)"
    no_target = f"CAST(NULL AS {target.selectExpr(target_only + ' AS k').schema['k'].dataType.simpleString()})" if kept else target_only

    def shape(df: DataFrame, ts: str, created: str, cby: str, uby: str, keep: str) -> DataFrame:
        value = ", ".join(["'_ts', " + ts, *order_fields, *data_fields, "'_uby', " + uby])
        return df.selectExpr(
            *[ident(k) for k in keys],
            f"named_struct({value}) AS _v",
            f"named_struct('_c', {created}, '_cby', {cby}) AS _cr",
            f"{keep} AS _keep",
        )

    ts = f"CAST({ident(load_ts)} AS TIMESTAMP)"
    parts = [shape(batches, ts, ts, text(user), text(user), no_target)]
    if target is not None:
        parts.append(shape(target, "last_updated_date", "created_date", "created_by", "last_updated_by", target_only))
    unioned = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    merged = unioned.groupBy(*[_q(k) for k in keys]).agg(F.max("_v").alias("_v"), F.min("_cr").alias("_cr"), F.max("_keep").alias("_keep"))
    return merged.selectExpr(
        *[ident(c) if c in keys else f"_v.{ident(c)} AS {ident(c)}" for c in data],
        *[f"_keep.{ident(c)} AS {ident(c)}" for c in kept],
        "_cr._cby AS created_by",
        "_cr._c AS created_date",
        "_v._uby AS last_updated_by",
        "_v._ts AS last_updated_date",
    )


def duplicate_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once in ``batch``, with their row counts."""
    return batch.groupBy(*[_q(k) for k in keys]).count().where(F.col("count") > 1)


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: list[str],
    load_ts: dt.datetime,
    user: str,
    order_by: list[str] | None = None,
    allow_new_columns: bool = False,
) -> DataFrame:
    """Type-1 merge of one batch into ``target`` with audit columns.

    Without ``order_by`` the batch must hold each key once (checked, raises
    ValueError); with it, the greatest ``order_by`` row of each key is used.
    Merging the same batch again changes nothing.
    """
    if not order_by:
        dup = duplicate_keys(batch, keys).limit(1).collect()
        if dup:
            raise ValueError(f"batch holds duplicate keys, e.g. {dup[0].asDict()}; give order_by")
    stamped = batch.withColumn(_TS, F.lit(load_ts).cast(T.TimestampType()))
    return merge_batches(
        target,
        stamped,
        keys,
        load_ts=_TS,
        order_by=list(order_by or []),
        user=user,
        allow_new_columns=allow_new_columns,
    )


def merge_outcomes(batch_keys: DataFrame, keys: list[str], batch_col: str = "load_date") -> DataFrame:
    """Per batch, keys updated, inserted and left untouched when batches apply in ``batch_col`` order.

    ``batch_keys`` holds (batch_col, keys...) rows, repeats allowed. A key is
    inserted by its first batch and updated by every later one; the keys
    untouched by a batch are those loaded before it and absent from it.
    """
    distinct = batch_keys.select(batch_col, *keys).distinct()
    first = distinct.groupBy(*keys).agg(F.min(batch_col).alias("_first"))
    tagged = distinct.join(first, keys)
    per_batch = tagged.groupBy(batch_col).agg(
        F.count_if(F.col("_first") < F.col(batch_col)).alias("updated"),
        F.count_if(F.col("_first") == F.col(batch_col)).alias("inserted"),
    )
    # Keys loaded before each batch: running total of earlier inserts. One
    # row per batch, so this window is over batch metadata only.
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("inserted").over(w), F.lit(0))
    return per_batch.select(
        batch_col,
        "updated",
        "inserted",
        (before - F.col("updated")).cast("bigint").alias("untouched"),
    )


def change_history(batches: DataFrame, keys: list[str], *, load_ts: str, changed: str) -> DataFrame:
    """Type-2 history in which a version lasts until a batch brings its key another value of ``changed``.

    ``batches`` holds data rows plus ``load_ts``; inside a batch the row with
    the greatest ``changed`` counts. Batches that repeat the value refresh the
    version's other columns and prolong it: a run of such batches (an island)
    is one row, with the data of its last batch. Adds version (from 1),
    valid_from, valid_to (the next version's valid_from, NULL for the last) and
    is_current, so a key's periods have no gap.

    Rows are first reduced to one per key and batch, so the window sees at most
    one row per batch for each key.
    """
    one = latest_per_key(batches, [load_ts, *keys], [changed])
    by_key = Window.partitionBy(*[_q(k) for k in keys])
    in_order = by_key.orderBy(_q(load_ts))
    opens = ~F.lag(_q(changed)).over(in_order).eqNullSafe(_q(changed)) | (F.row_number().over(in_order) == 1)
    numbered = one.withColumn("_opens", opens.cast("int")).withColumn("version", F.sum("_opens").over(in_order).cast("int"))
    data = [c for c in one.columns if c not in keys and c != load_ts]
    islands = numbered.groupBy(*[_q(k) for k in keys], "version").agg(
        F.min(_q(load_ts)).alias("valid_from"), F.max(F.struct(_q(load_ts).alias("_at"), F.struct(*[_q(c) for c in data]).alias("_row"))).alias("_last")
    )
    following = F.lead("valid_from").over(by_key.orderBy("version"))
    return islands.withColumn("valid_to", following).select(
        *[_q(c) if c in keys else F.col(f"_last._row.`{c}`").alias(c) for c in one.columns if c != load_ts],
        "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def version_history(batches: DataFrame, keys: list[str], *, load_ts: str, order_by: list[str] = ()) -> DataFrame:
    """Type-2 history: one row per key and batch holding it, valid from that batch to the next one.

    ``batches`` holds data rows plus ``load_ts``. Inside a batch the row with
    the greatest ``order_by`` is the key's version (ties decided by the row).
    Versions are first reduced to one row per (batch, key) by a map-side
    combined aggregation, so the window that links consecutive versions sees
    at most one row per batch for each key, however many raw rows a key has.
    """
    one = latest_per_key(batches, [load_ts, *keys], list(order_by))
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(_q(load_ts))
    return one.select(
        "*",
        _q(load_ts).alias("valid_from"),
        F.lead(_q(load_ts)).over(w).alias("valid_to"),
        F.lead(_q(load_ts)).over(w).isNull().alias("is_current"),
        F.row_number().over(w).alias("version"),
    ).drop(load_ts)
