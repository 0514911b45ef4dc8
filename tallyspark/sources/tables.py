"""Readers for the sales extract, the category map and the other input tables.

Every reader returns a lazy DataFrame; nothing is collected.  Tables are
Parquet, read with footer schemas so filters and column pruning reach the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.schema import OPTIONAL_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, SOURCE_NAMES

log = logging.getLogger(__name__)

TABLE_NAMES = [
    "invoice_lines", "category_map", "user_accounts", "entitlement_changes",
    "extract_runs", "report_requests",
]


class DataError(ValueError):
    """The input data cannot be used: empty file, missing column and so on."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# How Spark reports a zero-byte Parquet file when it reads the footers.
_EMPTY_FILE_SIGNS = ("UNABLE_TO_INFER_SCHEMA", "Unable to infer schema", "is not a Parquet file",
                     "length is too low")


def _is_empty_file_error(exc: Exception) -> bool:
    text = str(exc)
    return any(sign in text for sign in _EMPTY_FILE_SIGNS)


def read_parquet(spark: SparkSession, path: str, what: str) -> DataFrame:
    """Read Parquet, turning the empty-file failure into a clear data error.

    The footer is read when the schema is inferred, so an empty file fails
    here, before any row is read.
    """
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if _is_empty_file_error(exc):
            raise DataError(f"{what} at {path} is empty or unreadable") from exc
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables from a folder of ``<name>.parquet`` files."""
    return read_parquet(spark, table_path(data_dir, name), name)


def conform_schema(raw: DataFrame) -> DataFrame:
    """Present the extract under the conformed column names, types as read.

    Columns may arrive under the extract's own names (``InvDate``,
    ``BP Code`` ...) or already conformed.  A missing date column is a data
    error; missing optional columns are skipped; other columns pass through
    after the known ones.
    """
    renames = {src: ours for ours, src in SOURCE_NAMES.items() if src in raw.columns and ours not in raw.columns}
    df = raw.withColumnsRenamed(renames) if renames else raw
    if "inv_date" not in df.columns:
        raise DataError("the sales file has no invoice date column (inv_date / InvDate)")
    required = [c for c in RAW_COLUMNS if c not in OPTIONAL_COLUMNS and c not in ("line_seq", "posted_at")]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise DataError(f"the sales file lacks required columns: {', '.join(missing)}")
    known = [c for c in RAW_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in known]
    return df.select(*known, *extra)


def number_lines(raw: DataFrame) -> DataFrame:
    """Add ``line_seq`` to a file-based table: lines in file order, files by path.

    Numbers rise but have gaps between files.  The broadcast side has one row
    for each file, a list that Spark's driver holds for any scan.
    """
    placed = raw.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
    files = raw.select(F.col("_metadata.file_path").alias("_path")).distinct()
    files = files.withColumn("_file", F.row_number().over(Window.orderBy("_path")).cast("bigint") - 1)
    numbered = placed.join(F.broadcast(files), "_path")
    return numbered.withColumn("line_seq", F.shiftleft("_file", 40) + F.col("_row")).drop("_path", "_row", "_file")


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw fact file (a file or a folder of files) with the columns it has.

    Without line numbers, lines are numbered in file order.
    """
    raw = read_parquet(spark, path, "sales file")
    return conform_schema(raw if "line_seq" in raw.columns else number_lines(raw))


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw fact file; columns that the extract lacks are null."""
    df = read_extract(spark, path)
    absent = [f for f in RAW_SCHEMA if f.name not in df.columns]
    return conform_schema(df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})) if absent else df


def read_category_map(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the category remap list, or None when it cannot be used.

    A wrong path is an error.  A zero-byte file or one without the key and
    target columns only logs a warning, and the original categories are kept.
    Columns may use the extract's names (``ProductCategory``, ``Prod Ctg_Updated``).
    """
    if path is None:
        return None
    try:
        m = spark.read.parquet(path)
    except Exception as exc:
        if not _is_empty_file_error(exc):
            raise
        log.warning("category map %s is empty or unreadable; keeping original categories", path)
        return None
    return usable_category_map(m)


def usable_category_map(m: DataFrame) -> DataFrame | None:
    """Conform a category map's columns, or None (with a warning) when it lacks them."""
    renames = {"ProductCategory": "product_category", "Prod Ctg_Updated": "updated_category"}
    m = m.withColumnsRenamed({k: v for k, v in renames.items() if k in m.columns})
    if "product_category" not in m.columns or "updated_category" not in m.columns:
        log.warning("category map lacks product_category/updated_category; keeping original categories")
        return None
    return m


def source_freshness(df: DataFrame) -> DataFrame:
    """Latest modification time of the files behind a file-based DataFrame."""
    return df.select(F.max(F.col("_metadata.file_modification_time")).alias("modified_at"))
