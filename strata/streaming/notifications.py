"""Run status notifications from the run log read as a stream.

Each micro-batch of new run-log rows is appended to a state table (one
folder per epoch, overwritten on replay), then a message is (re)built for
every run the micro-batch touched, from the run's rows in the whole state,
and put in an outbox (again one folder per epoch). The current message of a
run is its latest one, so late rows of a run refresh its message and a
replayed epoch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import control

RUN_KEY = "pipeline_group_id"


def handle_micro_batch(batch: DataFrame, epoch_id: int, state_path: str, outbox_path: str) -> None:
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{state_path}/epoch={epoch_id}")
    state = spark.read.parquet(state_path).drop("epoch")
    touched = batch.select(RUN_KEY).distinct()
    messages = control.run_notifications(state.join(touched, RUN_KEY, "left_semi"))
    messages.write.mode("overwrite").parquet(
        f"{outbox_path}/epoch={epoch_id}"
    )


def notify_runs(spark: SparkSession, log_path: str, work_path: str) -> DataFrame:
    """Process the run log at ``log_path`` as a stream until caught up; return the current messages."""
    state_path, outbox_path, checkpoint = f"{work_path}/state", f"{work_path}/outbox", f"{work_path}/_checkpoint"
    if log_path.endswith(".parquet"):
        # A single stored file: a glob matching only it, since a plain file
        # path is not accepted as the base path of a file stream.
        log_path = log_path[:-1] + "[t]"
    stream = spark.readStream.schema(control.RUN_LOG_SCHEMA).parquet(log_path)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: handle_micro_batch(df, epoch, state_path, outbox_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_messages(spark, outbox_path)


def current_messages(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Latest message of each run in the outbox."""
    outbox = spark.read.parquet(outbox_path)
    w = Window.partitionBy(RUN_KEY).orderBy(F.col("epoch").desc())
    return outbox.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "epoch")
