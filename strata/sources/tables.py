"""Reading stored tables and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_READS: dict[tuple, DataFrame] = {}


def _file_signature(spark: SparkSession, path: str) -> tuple | None:
    """(length, modification time) of ``path`` if it is a single file, else None."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    if status.isDirectory():
        return None
    return status.getLen(), status.getModificationTime()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` (``{root}/{name}.parquet``).

    A table stored as one file is read once per session and reused while
    the file's length and modification time stay the same; a table stored
    as a folder is listed again on every read, so new files are always seen.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    signature = _file_signature(spark, path)
    if signature is None:
        return spark.read.parquet(path)
    key = (id(spark), path, signature)
    df = _READS.get(key)
    if df is None or df.sparkSession is not spark:
        df = spark.read.parquet(path)
        _READS[key] = df
    return df


def read_landed_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                        skip_unreadable: bool = False) -> DataFrame:
    """Read every Parquet file below ``path`` and tag rows with their file's path.

    ``source_file`` comes from the hidden ``_metadata`` column, so the path of
    each landed file is known without listing files on the driver. With
    ``skip_unreadable`` corrupt files are skipped instead of failing the read;
    :func:`unreadable_files` then names them.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if skip_unreadable:
        reader = reader.option("ignoreCorruptFiles", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def landed_file_list(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """Every file below ``path`` matching ``pattern``: path and length, without reading contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(path)
    )
    return files.select(F.col("path").alias("source_file"), "length")


def unreadable_files(listed: DataFrame, rows: DataFrame) -> DataFrame:
    """Listed files that gave no rows: unreadable (or empty) files to quarantine.

    ``listed`` is :func:`landed_file_list`; ``rows`` the rows read with
    ``source_file``. Valid files without rows show up as well, so a caller
    can tell them apart by ``length``.
    """
    read = rows.select("source_file").distinct()
    return listed.join(read, "source_file", "left_anti")


def read_landed_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files below ``path`` with a header, every column as text.

    Rows that do not parse are kept (PERMISSIVE); typing is left to the
    inference step, so nothing is lost at read time.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .schema(schema)
        .csv(path)
    )
    return df.withColumn("source_file", F.col("_metadata.file_path"))
