"""The sources of the sales lakehouse: where their landed rows live and how they are keyed."""

from __future__ import annotations

from dataclasses import dataclass, field

from strata.functions.columns import table_prefix


@dataclass(frozen=True)
class SourceSpec:
    """One landed source.

    ``source_name`` is its folder name under the schema, ``table`` the table
    that holds every landed row of every file of it (with ``source_file``),
    ``keys`` its merge keys (unprefixed) and ``order_column`` the column that
    decides between two versions of a key inside one batch. The columns of
    an ``is_text`` source land as text and are typed by inference.
    """

    source_name: str
    table: str
    keys: tuple[str, ...]
    schema_name: str = "SalesLT"
    order_column: str = "ModifiedDate"
    prefix: str = field(default="")
    is_text: bool = False

    def __post_init__(self):
        if not self.prefix:
            object.__setattr__(self, "prefix", table_prefix(self.source_name))

    @property
    def prefixed_keys(self) -> list[str]:
        return [self.prefix + k for k in self.keys]

    @property
    def silver_name(self) -> str:
        return self.table.replace("bronze_", "silver_").replace("landing_", "silver_")


USER = "lakehouse_etl"

# The nine SQL sources of schema SalesLT, landed as Parquet extracts.
CUSTOMER = SourceSpec("Customer", "bronze_customer", ("CustomerID",))
ADDRESS = SourceSpec("Address", "bronze_address", ("AddressID",))
CUSTOMER_ADDRESS = SourceSpec("CustomerAddress", "bronze_customer_address", ("CustomerID", "AddressID"))
PRODUCT = SourceSpec("Product", "bronze_product", ("ProductID",))
PRODUCT_CATEGORY = SourceSpec("ProductCategory", "bronze_product_category", ("ProductCategoryID",))
PRODUCT_DESCRIPTION = SourceSpec("ProductDescription", "bronze_product_description", ("ProductDescriptionID",))
MODEL_DESCRIPTION = SourceSpec(
    "ProductModelProductDescription",
    "bronze_model_description",
    ("ProductModelID", "ProductDescriptionID", "Culture"),
)
ORDER_HEADER = SourceSpec("SalesOrderHeader", "bronze_order_header", ("SalesOrderID",))
ORDER_DETAIL = SourceSpec("SalesOrderDetail", "bronze_order_detail", ("SalesOrderID", "SalesOrderDetailID"))

# The CSV file source of schema FileIngest; every column lands as text.
CUSTOMER_DEMO = SourceSpec(
    "CustomerSourceDemo",
    "landing_customer_demo",
    ("CustomerID",),
    schema_name="FileIngest",
    order_column="Timestamp",
    is_text=True,
)

SQL_SOURCES: tuple[SourceSpec, ...] = (
    CUSTOMER,
    ADDRESS,
    CUSTOMER_ADDRESS,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_DESCRIPTION,
    MODEL_DESCRIPTION,
    ORDER_HEADER,
    ORDER_DETAIL,
)
ALL_SOURCES: tuple[SourceSpec, ...] = SQL_SOURCES + (CUSTOMER_DEMO,)

# Product models feed no gold table, so the jobs that end in gold don't load them.
PRODUCT_MODEL = SourceSpec("ProductModel", "bronze_product_model", ("ProductModelID",))
SALES_SOURCES: tuple[SourceSpec, ...] = SQL_SOURCES + (PRODUCT_MODEL,)

BY_NAME = {s.source_name: s for s in ALL_SOURCES}
BY_TABLE = {s.table: s for s in ALL_SOURCES}
