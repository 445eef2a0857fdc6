"""Split joins, the fact as of the order date, the quality gate and the run log, on small tables and rows made up for the tests."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.operators import control as log_rules
from strata.plans import control
from strata.session import fresh_lake
from strata.sources import catalog


def counted(df):
    return sorted(map(tuple, df.collect()), key=str)


def version_at(versions, when):
    """The last version that had begun by then, else the first."""
    begun = [v for v in versions if v.valid_from <= when]
    return max(begun or [min(versions, key=lambda v: v.version)], key=lambda v: v.version)


def test_run_log_only_grows(spark):
    log = control.RunLogStore(spark, fresh_lake(spark, "run_log"))
    schema = dict(part.split(" ") for part in log_rules.RUN_LOG_SCHEMA.split(", "))

    def load(run, status):
        given = {"pipeline_group_id": run, "pipeline_run_id": f"{run}-{status}", "pipeline_name": "load", "table_load_status": status}
        return spark.range(1).select(*[F.lit(given.get(c)).cast(t).alias(c) for c, t in schema.items()])

    def files():
        return {(p, p.stat().st_mtime_ns) for p in Path(log.path.removeprefix("file:")).rglob("*.parquet") if p.is_file()}

    def statuses():
        return sorted((r.pipeline_group_id, r.pipeline_run_id, r.pipeline_status) for r in log.read("history").where(F.col("pipeline_name") == "load").collect())

    assert log.read("staging").isEmpty() and log.read("history").isEmpty()
    log.stage(load("r1", "Succeeded"))
    log.stage(load("r1", "Failed"))
    before = files()
    assert [(r.pipeline_group_id, r.pipeline_status) for r in log.close_runs().collect()] == [("r1", "Failed")]
    assert log.read("staging").isEmpty()

    # A load staged after its run was closed, beside one of a new run.
    log.stage(load("r1", "Succeeded").withColumn("pipeline_run_id", F.lit("late")))
    log.stage(load("r2", "Succeeded"))
    assert [r.pipeline_group_id for r in log.close_runs().collect()] == ["r2"]
    assert statuses() == [("r1", "late", "Failed"), ("r1", "r1-Failed", "Failed"), ("r1", "r1-Succeeded", "Failed"), ("r2", "r2-Succeeded", "Succeeded")]
    assert before <= files()
