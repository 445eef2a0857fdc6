"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Time zone: all timestamps are UTC instants and
# dates are UTC dates. Parquet timestamps are written as TIMESTAMP_MICROS so
# that min/max statistics allow row-group skipping on watermark filters.
# Generated code: Java never compiles methods of over 8,000 bytes, and merges of
# wide tables make such methods, so Spark is told to split their work up instead.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings for a production-sized run: adaptive execution re-plans joins and
# splits skewed partitions at run time, and coalesces small shuffle output.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
}

LAKE_ROOT_CONF = "strata.lake.root"


def apply_job_conf(spark: SparkSession) -> None:
    """Set the settings every job expects (UTC, timestamp encoding, size of generated methods)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(
    master: str = "local[*]",
    app_name: str = "strata",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job and scale settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**REQUIRED_CONF, **SCALE_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    if master.startswith("local") and "spark.sql.warehouse.dir" not in conf:
        # A local session keeps its catalog folder out of the working directory;
        # on a cluster the configured warehouse is used as is.
        conf["spark.sql.warehouse.dir"] = tempfile.mkdtemp(prefix="strata-warehouse-")
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is always set. Only
    when it is unset (a local session, as in tests) is a fresh local folder
    created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext._conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="strata-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Folder for silver, gold and control tables written by the jobs.

    ``strata.lake.root`` when set; otherwise a folder inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/lake"


def fresh_lake(spark: SparkSession, name: str) -> str:
    """A new, empty lake folder for one run of a job (never reused)."""
    return f"{lake_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage its path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
