"""Files passed over by the daily loads: merged one after another, and repaired afterwards."""

import datetime as dt

import pytest

from strata.plans import repairs
from strata.plans.loads import SilverLake, load_source
from strata.sources import catalog

SCHEMA = "ProductModelID long, Name string, ModifiedDate timestamp, source_file string"


def landed_file(name: str) -> str:
    return f"bronze/SalesLT/ProductModel/2026/01/05/{name}.parquet"


@pytest.fixture
def root(spark, tmp_path):
    """Three files of one day: two well named, one not."""
    day = lambda n: dt.datetime(2026, 1, n)
    early, late, bad = (landed_file(n) for n in ("ProductModel_2026-01-05_06-00-00", "ProductModel_2026-01-05_18-00-00", "ProductModel_2026-01-05 (1)"))
    rows = [
        (1, "early", day(1), early), (2, "only early", day(1), early), (3, "newer early", day(4), early), (3, "newer early", day(4), early), (None, "no key", day(1), early),
        (1, "late", day(2), late), (3, "older late", day(3), late), (4, "late", None, late),
        (4, "bad name", day(2), bad), (5, "bad name", None, bad),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/bronze_product_model.parquet")
    return str(tmp_path)


def names(lake: SilverLake) -> dict:
    return {r.pm_ProductModelID: r.pm_Name for r in lake.table(catalog.PRODUCT_MODEL).collect()}


def test_later_files_of_a_day_merge_into_silver(spark, root):
    lake = SilverLake(spark, f"{root}/lake", rows_per_bucket=2)
    found = repairs.load_every_file(spark, root, lake, catalog.PRODUCT_MODEL)
    assert [row[3:] for row in found] == [(1, 5, 0, 3, 3), (2, 3, 2, 1, 4)]
    assert names(lake) == {1: "late", 2: "only early", 3: "older late", 4: "late"}
    assert repairs.load_every_file(spark, root, lake, catalog.PRODUCT_MODEL) == []


def test_repair_brings_lost_keys_and_newer_versions_only(spark, root):
    lake = SilverLake(spark, f"{root}/lake")
    load_source(spark, root, lake, catalog.PRODUCT_MODEL, dt.date(2026, 1, 5))
    assert names(lake) == {1: "late", 3: "older late", 4: "late"}
    assert repairs.repair_source(spark, root, lake, catalog.PRODUCT_MODEL) == [("ProductModel", 2, 2, 2, 1, 5)]
    assert names(lake) == {1: "late", 2: "only early", 3: "newer early", 4: "bad name", 5: "bad name"}
    assert repairs.repair_source(spark, root, lake, catalog.PRODUCT_MODEL) == [("ProductModel", 0, 0, 0, 0, 5)]
