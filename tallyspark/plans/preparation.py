"""Jobs that clean the raw extract and check its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parsing import parse_date_any
from tallyspark.operators import checks
from tallyspark.operators import prepare as prep
from tallyspark.operators.prepare import prepare_sales
from tallyspark.plans.inputs import category_map, line_rows, prepared, raw_lines
from tallyspark.session import job_folder
from tallyspark.sources import snapshots
from tallyspark.sources.tables import conform_schema, read_extract, read_parquet, read_table, source_freshness, table_path


def prepare_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared sales table."""
    return line_rows(prepared(spark, data_dir))


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract under the conformed names, values, types and columns as read."""
    return conform_schema(read_parquet(spark, table_path(data_dir, "invoice_lines"), "sales file"))


def prepare_extract(spark: SparkSession, path: str, category_map: DataFrame | None, out_dir: str | None = None) -> DataFrame:
    """Prepare a sales file that may lack line numbers and optional columns.

    The prepared lines are written with the file's own columns only.  Those
    returned have line numbers as well, which reports need for the order of
    products.
    """
    lines = prepare_sales(read_extract(spark, path), category_map)
    numbered = "line_seq" in read_parquet(spark, path, "sales file").columns
    written = lines if numbered else lines.drop("line_seq")
    written.write.mode("errorifexists").parquet(out_dir or f"{job_folder(spark, 'prepared_extract')}/lines")
    return lines


def parse_invoice_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date text beside its parsed date."""
    raw = raw_lines(spark, data_dir)
    parsed = parse_date_any(F.col("inv_date"), raw.schema["inv_date"].dataType)
    return raw.select("line_seq", F.col("inv_date").cast("string").alias("inv_date_text"), parsed.alias("inv_date"))


def drop_undated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a valid invoice date, the date parsed."""
    return prep.drop_undated(raw_lines(spark, data_dir))


def parse_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures parsed to decimals."""
    return prep.parse_measures(raw_lines(spark, data_dir)).select(
        "line_seq", "qty_kg", "net_value", "qty_units", "qty_cases"
    )


def fill_unknown_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension columns with nulls set to 'Unknown'."""
    return prep.fill_unknown_keys(raw_lines(spark, data_dir)).select(
        "line_seq", "inv_num", "bp_code", "bp_name", "rgm", "dsm", "asm", "so", "customer_class", "cust_type",
        "whs_code", "document_type", "product_category", "product_group", "brand", "jc_period",
    )


def remap_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's raw category beside its one-hop remapped category."""
    remapped = prep.remap_categories(raw_lines(spark, data_dir), category_map(spark, data_dir), keep_original=True)
    return remapped.select("line_seq", "original_category", "product_category")


def quarantine_undated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines dropped for a missing or unparseable date, with the reason."""
    return prep.quarantine_undated_lines(raw_lines(spark, data_dir))


def prepare_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable value counts per raw column."""
    return prep.prepare_quality_summary(raw_lines(spark, data_dir))


def category_map_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the category map: repeats, chains and keys absent from the data."""
    return checks.category_map_check(read_table(spark, data_dir, "category_map"), raw_lines(spark, data_dir))


def category_chain_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each category's remap chain ends, with ambiguity and cycle flags."""
    raw_lines(spark, data_dir)
    return checks.category_chain_resolution(read_table(spark, data_dir, "category_map"))


def refresh_prepared_snapshot(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Full refresh of the prepared table, partitioned by invoice month.

    Writes a new snapshot (and the quarantined undated lines beside it),
    commits it with the source file stamp, and returns the table as read back.
    Without ``table_root`` the table goes to a new folder under the shared
    checkpoint folder.
    """
    table_root = table_root or job_folder(spark, "prepared_sales")
    raw = raw_lines(spark, data_dir)
    stamp = source_freshness(spark.read.parquet(table_path(data_dir, "invoice_lines"))).first()["modified_at"]
    table = prepare_sales(raw, category_map(spark, data_dir))
    snapshots.write_snapshot(table, table_root, source_modified_at=stamp,
                             side_tables={"quarantine": prep.quarantine_undated_lines(raw)})
    return snapshots.read_snapshot(spark, table_root, table.schema)


def refresh_changed_months(spark: SparkSession, data_dir: str, table_root: str) -> DataFrame:
    """Bring the prepared table up to date with the extract, writing only the months whose lines changed.

    Returns each month's lines before and after, and whether it changed.
    """
    stamp = source_freshness(spark.read.parquet(table_path(data_dir, "invoice_lines"))).first()["modified_at"]
    table = prepare_sales(raw_lines(spark, data_dir), category_map(spark, data_dir))
    return snapshots.update_snapshot(table, table_root, source_modified_at=stamp)


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that occur more than once, identical in every column, with their copy counts."""
    return checks.repeated_lines(raw_lines(spark, data_dir))
