"""Daily sales totals kept current from a stream of order extracts.

The newest version of every order is stored beside the totals. When a newer one
arrives, the order's old share is taken from its date and the new one added to
its own date. Each micro-batch stores the versions that it changes, and these
changes summed per date, in folders of its own, so one that runs twice
overwrites what it wrote; a date's total is the sum of its changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import apply_job_conf, fresh_lake
from strata.sources import catalog
from strata.sources.tables import read_table
from strata.streaming.landing import replay, stream_files

#: The greatest version of an order is its newest; NULL is lowest.
_VERSION = "struct<modified: timestamp, due: decimal(19,4), ordered: timestamp>"
VERSIONS_SCHEMA = f"SalesOrderID long, before {_VERSION}, newest {_VERSION}, epoch long"
TOTALS_SCHEMA = "order_date date, orders long, priced long, total_due decimal(38,4)"
#: Every so many micro-batches all versions are stored, not only the changed ones, so that the next ones read no older folders.
FULL_EVERY = 10


def update_totals(spark: SparkSession, landing: str, schema: T.StructType, totals: str, checkpoint: str) -> None:
    """Take every new order file below ``landing`` into the totals stored in ``totals``, then stop.

    The versions of the orders are stored in ``{totals}-versions``.
    """
    version = F.struct(F.col("ModifiedDate").alias("modified"), F.col("TotalDue").cast("decimal(19,4)").alias("due"), F.col("OrderDate").alias("ordered"))
    arriving = stream_files(spark, landing, schema).where("SalesOrderID IS NOT NULL").select(
        "SalesOrderID", F.lit(None).cast(_VERSION).alias("before"), version.cast(_VERSION).alias("newest")
    )
    versions = f"{totals}-versions"

    def store(batch: DataFrame, epoch: int) -> None:
        stored = batch.sparkSession.read.schema(VERSIONS_SCHEMA)
        if epoch > 0:
            since = (epoch - 1) // FULL_EVERY * FULL_EVERY
            known = stored.parquet(versions).where(F.col("epoch").between(since, epoch - 1))
            batch = batch.unionByName(known.select("SalesOrderID", F.col("newest").alias("before"), "newest"))
        orders = batch.groupBy("SalesOrderID").agg(F.max("before").alias("before"), F.max("newest").alias("newest"))
        changed = ~F.col("newest").eqNullSafe(F.col("before"))
        (orders if epoch % FULL_EVERY == 0 else orders.where(changed)).write.mode("overwrite").parquet(f"{versions}/epoch={epoch}")
        shares = stored.parquet(f"{versions}/epoch={epoch}").where(changed).select(
            F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("newest").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v"))))
        ).where("v IS NOT NULL").select("sign", "v.due", F.to_date("v.ordered").alias("order_date"))
        shares.groupBy("order_date").agg(
            F.sum("sign").alias("orders"), F.sum(F.when(F.col("due").isNotNull(), F.col("sign"))).alias("priced"),
            F.sum(F.when(F.col("sign") > 0, F.col("due")).otherwise(-F.col("due"))).cast("decimal(38,4)").alias("total_due"),
        ).write.mode("overwrite").parquet(f"{totals}/epoch={epoch}")

    arriving.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Orders and their total per UTC order date; the total is NULL where no order has one."""
    summed = spark.read.schema(TOTALS_SCHEMA).parquet(totals).groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("priced").alias("priced"), F.sum("total_due").cast("decimal(38,4)").alias("total_due")
    )
    return summed.where("orders > 0").select("order_date", "orders", F.when(F.col("priced") > 0, F.col("total_due")).alias("total_due"))


def live_daily_sales(spark: SparkSession, root: str, stop: dt.date = dt.date(2026, 2, 15)) -> DataFrame:
    """Daily totals of the newest version of every order, streamed from all order files with a stop and a restart."""
    apply_job_conf(spark)
    rows = read_table(spark, root, catalog.ORDER_HEADER.table).select("SalesOrderID", "ModifiedDate", "TotalDue", "OrderDate", "source_file")
    work = fresh_lake(spark, "live_daily_sales")
    replay(rows, f"{work}/landing", lambda: update_totals(spark, f"{work}/landing", rows.schema, f"{work}/totals", f"{work}/checkpoint"), stop)
    return read_totals(spark, f"{work}/totals")
