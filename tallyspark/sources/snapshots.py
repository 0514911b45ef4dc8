"""The prepared sales table on disk, one folder for each invoice month.

A commit lists the months that make up the table, each with the run that wrote
it, its number of lines, its first and last date, and a digest of its rows.
Readers follow the newest commit.  A month's folder is never changed once it is
written, so a run stopped part way leaves the table as it was, and a run that
rewrites a few months commits the folders of the others again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_SCHEMA = T.StructType([
    T.StructField("inv_month", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("digest", T.StringType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
])
COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("source_modified_at", T.TimestampType()),
    T.StructField("months", T.ArrayType(MONTH_SCHEMA)),
])
LINES_PER_FILE = 5_000_000


def with_month(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("inv_month", F.date_format("inv_date", "yyyy-MM"))


def month_summary(lines: DataFrame) -> DataFrame:
    """Lines, dates and digest of each ``inv_month``.

    The digest adds up two hashes of every row, so it ignores the order of
    rows but not how often each occurs.  Hashing skips nulls, so which values
    are null is hashed as well, and so are the columns' names.
    """
    columns = [c for c in lines.columns if c != "inv_month"]
    row = [F.lit(",".join(columns)), *columns, *(F.col(c).isNull() for c in columns)]
    total = lambda *seed: F.sum(F.xxhash64(*seed, *row).cast("decimal(38,0)")).cast("string")
    return lines.groupBy("inv_month").agg(
        F.count(F.lit(1)).alias("lines"), F.concat_ws(":", total(), total(F.lit(1))).alias("digest"),
        F.min("inv_date").alias("first_date"), F.max("inv_date").alias("last_date"))


def current_commit(spark: SparkSession, table_root: str, run_id: str | None = None) -> Row | None:
    """The newest commit, or that of ``run_id``; None if there is none."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{table_root}/_commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if run_id:
        commits = commits.where(F.col("run_id") == run_id)
    return commits.orderBy(F.desc("committed_at"), F.desc("run_id")).first()


def current_months(spark: SparkSession, table_root: str, run_id: str | None = None) -> dict[str, Row]:
    """What the newest commit, or that of ``run_id``, says of each month, oldest month first."""
    commit = current_commit(spark, table_root, run_id)
    return {m.inv_month: m for m in sorted(commit.months if commit else [], key=lambda m: m.inv_month)}


def new_run() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _write_months(lines: DataFrame, table_root: str, run_id: str) -> None:
    """Write whole months, in one file each or in several of ``LINES_PER_FILE``."""
    (
        lines.hint("rebalance", F.col("inv_month")).withColumn("run", F.lit(run_id)).write.mode("append")
        .option("maxRecordsPerFile", LINES_PER_FILE).partitionBy("inv_month", "run").parquet(f"{table_root}/months")
    )


def _commit(spark: SparkSession, table_root: str, run_id: str, months: list[Row], source_modified_at: dt.datetime | None) -> None:
    rows = [(run_id, dt.datetime.now(dt.timezone.utc), source_modified_at, [tuple(m[f] for f in MONTH_SCHEMA.names) for m in months])]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{table_root}/_commits")


def _read_months(spark: SparkSession, table_root: str, schema: T.StructType, months: list[Row]) -> DataFrame:
    schema = T.StructType([*(f for f in schema.fields if f.name != "inv_month"), T.StructField("inv_month", T.StringType())])
    if not months:
        return spark.createDataFrame([], schema)
    folders = [f"{table_root}/months/inv_month={m.inv_month}/run={m.run_id}" for m in months]
    return spark.read.schema(schema).option("basePath", f"{table_root}/months").parquet(*folders).select(*schema.names)


def write_snapshot(prepared: DataFrame, table_root: str, source_modified_at: dt.datetime | None = None,
                   side_tables: Mapping[str, DataFrame] | None = None) -> None:
    """Replace the whole table.

    ``side_tables`` (such as quarantined lines) are written under
    ``<table_root>/<name>/run=<id>`` before the commit.
    """
    spark, run_id = prepared.sparkSession, new_run()
    lines = with_month(prepared)
    _write_months(lines, table_root, run_id)
    for name, side in (side_tables or {}).items():
        side.write.mode("errorifexists").parquet(f"{table_root}/{name}/run={run_id}")
    present = [Row(inv_month=r.inv_month, run_id=run_id) for r in lines.select("inv_month").distinct().collect()]
    written = month_summary(_read_months(spark, table_root, lines.schema, present)).withColumn("run_id", F.lit(run_id))
    _commit(spark, table_root, run_id, written.collect(), source_modified_at)


def update_snapshot(prepared: DataFrame, table_root: str, source_modified_at: dt.datetime | None = None) -> DataFrame:
    """Make the table equal to ``prepared`` by writing only the months whose rows differ.

    Months that ``prepared`` lacks leave the table.  Returns ``inv_month``,
    ``lines_before``, ``lines_after`` and ``changed`` for each month of either.
    Without changes nothing is written.
    """
    spark, run_id = prepared.sparkSession, new_run()
    lines = with_month(prepared)
    before = current_months(spark, table_root)
    after = {r.inv_month: r for r in month_summary(lines).withColumn("run_id", F.lit(run_id)).collect()}
    same = {m for m in before.keys() & after.keys() if (before[m].lines, before[m].digest) == (after[m].lines, after[m].digest)}
    new = sorted(after.keys() - same)
    if new:
        _write_months(lines.where(F.col("inv_month").isin(new)), table_root, run_id)
    if new or before.keys() - same or not before:
        _commit(spark, table_root, run_id, [before[m] if m in same else after[m] for m in sorted(after)], source_modified_at)
    count = lambda months, m: months[m].lines if m in months else 0
    rows = [(m, count(before, m), count(after, m), m not in same) for m in sorted(before.keys() | after.keys())]
    return spark.createDataFrame(rows, "inv_month string, lines_before long, lines_after long, changed boolean")


def read_snapshot(spark: SparkSession, table_root: str, prepared_schema: T.StructType, run_id: str | None = None) -> DataFrame:
    """Read the current table, or as the commit of ``run_id`` left it; filters on inv_month prune whole months."""
    if not current_commit(spark, table_root, run_id):
        raise FileNotFoundError(f"no committed snapshot under {table_root}")
    return _read_months(spark, table_root, prepared_schema, list(current_months(spark, table_root, run_id).values()))
