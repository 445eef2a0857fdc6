"""Silver tables: the daily batches of a source merged into one keyed, cleaned table.

For each source, the daily batch of each date folder is its latest well-named
file. Batches apply in date order; inside a batch, exact repeats count once
and each key keeps its greatest order-column value (``ModifiedDate``, or
``Timestamp`` for the CSV source). NULLs get type defaults, columns get the
source's prefix, and the batch is upserted with audit columns, the load time
being the batch time and the user ``lakehouse_etl``.

The whole replay is one plan: an inventory pass over ``source_file``, a
broadcast selection of the daily-batch rows, a per-row clean-up and one keyed
aggregation (see :mod:`strata.operators.merge`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleanse, infer, inventory, merge
from strata.session import apply_job_conf
from strata.sources import catalog
from strata.sources.catalog import SourceSpec
from strata.sources.tables import read_table

LOAD_COLUMNS = ("load_date", "batch_ts")


def landed(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    """All landed rows of a source, every file."""
    return read_table(spark, root, spec.table)


def daily_batch_list(landed_rows: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily batches (one per folder date) of a source's landed rows, optionally within [start, end]."""
    batches = inventory.daily_batches(inventory.file_inventory(landed_rows))
    if start is not None:
        batches = batches.where(F.col("load_date") >= F.lit(start))
    if end is not None:
        batches = batches.where(F.col("load_date") <= F.lit(end))
    return batches


def csv_types(spark: SparkSession, root: str, spec: SourceSpec = catalog.CUSTOMER_DEMO) -> dict[str, str]:
    """Inferred types of the CSV source, over every landed row."""
    rows = landed(spark, root, spec)
    columns = [c for c in rows.columns if c != "source_file"]
    return infer.collect_types(infer.infer_types(rows, columns))


def checked_csv_rows(rows: DataFrame, types: dict[str, str], spec: SourceSpec = catalog.CUSTOMER_DEMO) -> DataFrame:
    """CSV rows with typed columns and ``bad_column`` (see :func:`strata.operators.infer.cast_with_check`)."""
    return infer.cast_with_check(rows, types, key_columns=spec.keys)


def has_keys(spec: SourceSpec):
    """True for rows whose key columns are all non-NULL."""
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def clean_batch(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """Batch rows ready to merge: NULL keys removed, NULLs filled, names prefixed.

    Keeps ``load_date`` and ``batch_ts``. Rows with a NULL key cannot be
    merged; they are quarantined by the load job, never filled into a
    sentinel key.
    """
    keep = tuple(c for c in LOAD_COLUMNS if c in rows.columns)
    data = rows.drop("source_file")
    keyed = data.where(has_keys(spec))
    filled = cleanse.fill_nulls(keyed, skip=keep)
    return cleanse.prefix_columns(filled, prefix=spec.prefix, keep=keep)


def batch_rows(
    spark: SparkSession,
    root: str,
    spec: SourceSpec,
    start: dt.date | None = None,
    end: dt.date | None = None,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Cleaned rows of the source's daily batches in [start, end], with load_date and batch_ts."""
    rows = landed(spark, root, spec)
    chosen = daily_batch_list(rows, start, end)
    picked = inventory.rows_of_files(rows, chosen)
    if spec.is_text:
        types = types if types is not None else csv_types(spark, root, spec)
        picked = infer.accepted_rows(checked_csv_rows(picked, types, spec))
    return clean_batch(picked, spec)


def merge_into(target: DataFrame | None, cleaned: DataFrame, spec: SourceSpec) -> DataFrame:
    """Merge cleaned batch rows (any number of batches) into ``target``."""
    return merge.merge_batches(
        target,
        cleaned.drop("load_date"),
        spec.prefixed_keys,
        load_ts="batch_ts",
        order_by=[spec.prefix + spec.order_column],
        user=catalog.USER,
    )


def silver_table(
    spark: SparkSession,
    root: str,
    spec: SourceSpec,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """The silver table of ``spec`` after applying its daily batches (optionally only those in [start, end])."""
    apply_job_conf(spark)
    return merge_into(None, batch_rows(spark, root, spec, start, end), spec)


# Silver tables by source, as pure plans over the landed tables.

def silver_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customers merged across daily batches, key c_CustomerID."""
    return silver_table(spark, root, catalog.CUSTOMER)


def silver_address(spark: SparkSession, root: str) -> DataFrame:
    """Addresses merged across daily batches, key a_AddressID."""
    return silver_table(spark, root, catalog.ADDRESS)


def silver_customer_address(spark: SparkSession, root: str) -> DataFrame:
    """Customer-address links merged across daily batches, key (ca_CustomerID, ca_AddressID)."""
    return silver_table(spark, root, catalog.CUSTOMER_ADDRESS)


def silver_product(spark: SparkSession, root: str) -> DataFrame:
    """Products merged across daily batches, key p_ProductID."""
    return silver_table(spark, root, catalog.PRODUCT)


def silver_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Product categories merged across daily batches, key pc_ProductCategoryID."""
    return silver_table(spark, root, catalog.PRODUCT_CATEGORY)


def silver_product_description(spark: SparkSession, root: str) -> DataFrame:
    """Product descriptions merged across daily batches, key pd_ProductDescriptionID."""
    return silver_table(spark, root, catalog.PRODUCT_DESCRIPTION)


def silver_model_description(spark: SparkSession, root: str) -> DataFrame:
    """Model-description links merged across daily batches; Culture compared as stored."""
    return silver_table(spark, root, catalog.MODEL_DESCRIPTION)


def silver_order_header(spark: SparkSession, root: str) -> DataFrame:
    """Order headers merged across daily batches, key soh_SalesOrderID."""
    return silver_table(spark, root, catalog.ORDER_HEADER)


def silver_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Order lines merged across daily batches, key (sod_SalesOrderID, sod_SalesOrderDetailID)."""
    return silver_table(spark, root, catalog.ORDER_DETAIL)


def silver_customer_demo(spark: SparkSession, root: str) -> DataFrame:
    """The customer CSV source typed by inference, quarantined rows left out, merged by csd_CustomerID."""
    return silver_table(spark, root, catalog.CUSTOMER_DEMO)


def order_header_history(spark: SparkSession, root: str) -> DataFrame:
    """Every daily version of each silver order header, with validity (a type-2 history).

    One row per order and daily batch that held it: the batch's version of
    the row (cleaned and prefixed like silver), valid_from = that batch's
    time, valid_to = the next batch holding the order (NULL for the current
    version), is_current and a version number. The last version of each
    order equals its row in ``silver_order_header``.
    """
    apply_job_conf(spark)
    spec = catalog.ORDER_HEADER
    cleaned = batch_rows(spark, root, spec).drop("load_date")
    return merge.version_history(cleaned, spec.prefixed_keys, load_ts="batch_ts",
                                 order_by=[spec.prefix + spec.order_column])
