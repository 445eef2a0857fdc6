"""Jobs that load one silver table each from all of its landed batches.

Every job writes the table, the profile of each batch, the quarantine of rows
that can't be merged and the report of malformed file names to a new lake
folder, and returns the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans.loads import SilverLake, load_source
from strata.session import fresh_lake
from strata.sources import catalog
from strata.sources.catalog import SourceSpec


def load_table(spark: SparkSession, root: str, spec: SourceSpec) -> DataFrame:
    """Load every daily batch of ``spec`` into a new silver table and return it."""
    lake = SilverLake(spark, fresh_lake(spark, f"silver_{spec.source_name}"))
    load_source(spark, root, lake, spec, dt.date.max)
    return lake.table(spec)


def silver_customer(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of customer rows."""
    return load_table(spark, root, catalog.CUSTOMER)


def silver_address(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of address rows."""
    return load_table(spark, root, catalog.ADDRESS)


def silver_customer_address(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of customer address rows."""
    return load_table(spark, root, catalog.CUSTOMER_ADDRESS)


def silver_product(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of product rows."""
    return load_table(spark, root, catalog.PRODUCT)


def silver_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of product category rows."""
    return load_table(spark, root, catalog.PRODUCT_CATEGORY)


def silver_product_description(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of product description rows."""
    return load_table(spark, root, catalog.PRODUCT_DESCRIPTION)


def silver_model_description(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of model description rows."""
    return load_table(spark, root, catalog.MODEL_DESCRIPTION)


def silver_product_model(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of product model rows."""
    return load_table(spark, root, catalog.PRODUCT_MODEL)


def silver_order_header(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of order header rows."""
    return load_table(spark, root, catalog.ORDER_HEADER)


def silver_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of order detail rows."""
    return load_table(spark, root, catalog.ORDER_DETAIL)


def silver_customer_demo(spark: SparkSession, root: str) -> DataFrame:
    """Load and return the silver table of customer demo rows."""
    return load_table(spark, root, catalog.CUSTOMER_DEMO)
