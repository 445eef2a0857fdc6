"""Column expressions over landed file paths.

Landed files follow ``{zone}/{schema}/{source}/{yyyy}/{MM}/{dd}/{source}_{yyyy-MM-dd_HH-mm-ss}.{ext}``,
possibly below a storage prefix (``s3://bucket/lake/...``). All parts are read
from the end of the path, so any prefix works.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-named batch: .../{source}/yyyy/MM/dd/{source}_yyyy-MM-dd_HH-mm-ss.{parquet|csv},
# the file name repeating the folder's source name (back-reference \1).
_BATCH_NAME = r"([^/]+)/\d{4}/\d{2}/\d{2}/\1_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.(?:parquet|csv)$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"

# Batch time as written in a file name.
BATCH_TS_FORMAT = "yyyy-MM-dd_HH-mm-ss"

# File extensions of landed batches: Parquet extracts and CSV files.
BATCH_EXTENSIONS = ("parquet", "csv")


def _segment(path: Column, from_end: int) -> Column:
    """Path segment counted from the end (1 = the file name); NULL if the path is shorter."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= from_end, F.element_at(parts, -from_end))


def schema_name(path: Column) -> Column:
    """The schema segment (e.g. ``SalesLT``)."""
    return _segment(path, 6)


def source_name(path: Column) -> Column:
    """The source segment after the schema (e.g. ``SalesOrderDetail``)."""
    return _segment(path, 5)


def folder_date(path: Column) -> Column:
    """The ``yyyy/MM/dd`` folder date, NULL when the path has none or it is invalid."""
    text = F.concat_ws("-", _segment(path, 4), _segment(path, 3), _segment(path, 2))
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def file_name(path: Column) -> Column:
    """The last path segment."""
    return F.element_at(F.split(path, "/"), -1)


def batch_timestamp(path: Column) -> Column:
    """Batch time encoded in the file name, NULL when the name is malformed.

    The name must be ``{source}_`` + ``yyyy-MM-dd_HH-mm-ss`` + ``.parquet`` or
    ``.csv``, exactly, and a valid UTC time; date-only names, copies with a
    ``(1)`` suffix or a ``T`` separator give NULL.
    """
    stamp = F.regexp_extract(path, _BATCH_NAME, 2)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(BATCH_TS_FORMAT)))


def file_columns(path: Column) -> list[Column]:
    """Standard descriptive columns of a landed file path."""
    return [
        schema_name(path).alias("schema_name"),
        source_name(path).alias("source_name"),
        folder_date(path).alias("load_date"),
        file_name(path).alias("file_name"),
        batch_timestamp(path).alias("batch_ts"),
    ]


def batch_path(zone: str, schema: str, source: str, ts_text: str, ext: str) -> str:
    """Relative path of a new batch file, ``ts_text`` in ``yyyy-MM-dd_HH-mm-ss`` form."""
    yyyy, mm, dd = ts_text[0:4], ts_text[5:7], ts_text[8:10]
    return f"{zone}/{schema}/{source}/{yyyy}/{mm}/{dd}/{source}_{ts_text}.{ext}"
