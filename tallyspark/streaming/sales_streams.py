"""Streaming preparation and continuously updated daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.measures import tonnes_of, value_of
from tallyspark.operators.prepare import prepare_sales, quarantine_undated_lines
from tallyspark.schema import RAW_SCHEMA
from tallyspark.streaming import versions


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw invoice-line files arriving under ``source``, read with the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_prepare_stream(
    spark: SparkSession, source: str, category_map: DataFrame | None, table_dir: str, quarantine_dir: str,
    checkpoint_dir: str, available_now: bool = True, interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Append prepared lines to a Parquet table and undated lines to a quarantine table.

    Both sinks are Spark's file sink, which commits each micro-batch through its
    own log, so restarts from the checkpoint neither lose nor duplicate lines.
    """
    raw = raw_stream(spark, source, max_files_per_trigger)
    prepared = prepare_sales(raw, category_map)
    quarantined = quarantine_undated_lines(raw)
    queries = []
    for df, out, name in ((prepared, table_dir, "prepared"), (quarantined, quarantine_dir, "quarantine")):
        writer = df.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{checkpoint_dir}/{name}"
        )
        queries.append(_trigger(writer, available_now, interval).start(out))
    return queries


def daily_category_totals(prepared: DataFrame) -> DataFrame:
    """Streaming aggregate: tonnes, value and lines per (invoice date, category).

    No watermark: a late line still updates its own day.  State holds one row
    per (day, category), bounded by the calendar and the category list.
    """
    return prepared.groupBy("inv_date", "product_category").agg(
        tonnes_of(F.sum("qty_kg")).alias("total_tonnes"),
        value_of(F.sum("net_value")).alias("total_value"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def daily_kpis(prepared: DataFrame) -> DataFrame:
    """Streaming daily KPIs with exact distinct counts.

    Sums read every line.  Distinct counts read a de-duplicated stream of
    (day, kind, value) members, so each invoice, distributor or category is
    counted once per day however often it repeats; the de-duplication state is
    keyed by member and spreads across the state store's partitions.
    """
    sums = prepared.select(
        "inv_date", F.lit("line").alias("_kind"), F.lit(None).cast("string").alias("_member"), "qty_kg", "net_value"
    )
    members = prepared.select(
        "inv_date",
        F.explode(F.array(
            F.struct(F.lit("inv").alias("k"), F.col("inv_num").alias("m")),
            F.struct(F.lit("bp").alias("k"), F.col("bp_code").alias("m")),
            F.struct(F.lit("cat").alias("k"), F.col("product_category").alias("m")),
        )).alias("_e"),
    ).select(
        "inv_date", F.col("_e.k").alias("_kind"), F.col("_e.m").alias("_member"),
        F.lit(None).cast("decimal(24,6)").alias("qty_kg"), F.lit(None).cast("decimal(24,6)").alias("net_value"),
    ).where(F.col("_member").isNotNull()).dropDuplicates(["inv_date", "_kind", "_member"])
    return sums.unionByName(members).groupBy("inv_date").agg(
        tonnes_of(F.sum("qty_kg")).alias("total_tonnes"),
        value_of(F.sum("net_value")).alias("total_value"),
        F.count_if(F.col("_kind") == "inv").cast("bigint").alias("invoices"),
        F.count_if(F.col("_kind") == "bp").cast("bigint").alias("distributors"),
        F.count_if(F.col("_kind") == "cat").cast("bigint").alias("categories"),
    )


def daily_tonnes(prepared: DataFrame) -> DataFrame:
    """Streaming aggregate: kilograms per invoice date (decimal)."""
    return prepared.groupBy("inv_date").agg(F.sum("qty_kg").alias("kg"))


def _upserting(root: str, keys: list[str], after=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            versions.upsert_version(batch, root, keys, batch_id)
            if after is not None:
                after(batch.sparkSession, batch_id)
        finally:
            batch.unpersist()
    return write


def start_upsert_stream(aggregate: DataFrame, keys: list[str], result_root: str, checkpoint_dir: str,
                        available_now: bool = True, interval: str = "1 minute", after=None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, upserting changed keys per batch.

    ``after(spark, batch_id)``, if given, runs once the batch's version is
    written, to refresh tables derived from it.
    """
    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _upserting(result_root, keys, after)
    )
    return _trigger(writer, available_now, interval).start()


def start_daily_category_stream(spark, source, category_map, result_root, checkpoint_dir, **kw) -> StreamingQuery:
    prepared = prepare_sales(raw_stream(spark, source, kw.pop("max_files_per_trigger", None)), category_map)
    return start_upsert_stream(daily_category_totals(prepared), ["inv_date", "product_category"], result_root,
                               checkpoint_dir, **kw)


def start_kpi_stream(spark, source, category_map, result_root, checkpoint_dir, **kw) -> StreamingQuery:
    prepared = prepare_sales(raw_stream(spark, source, kw.pop("max_files_per_trigger", None)), category_map)
    return start_upsert_stream(daily_kpis(prepared), ["inv_date"], result_root, checkpoint_dir, **kw)


def start_daily_tonnes_stream(spark, source, category_map, result_root, checkpoint_dir, **kw) -> StreamingQuery:
    """Keep daily tonnes, and the volume comparison at the latest date, current per batch.

    The comparison is rewritten after every batch as a one-row versioned
    table under ``<result_root>/comparison``; late lines for earlier days
    change it whenever they fall inside the trailing week.
    """
    prepared = prepare_sales(raw_stream(spark, source, kw.pop("max_files_per_trigger", None)), category_map)

    def refresh_comparison(session: SparkSession, batch_id: int) -> None:
        versions.write_version(_comparison_from(session, result_root), f"{result_root}/comparison", batch_id)

    return start_upsert_stream(daily_tonnes(prepared), ["inv_date"], result_root, checkpoint_dir,
                               after=refresh_comparison, **kw)


DAILY_CATEGORY_SCHEMA = "inv_date date, product_category string, total_tonnes double, total_value double, lines bigint"
DAILY_KPI_SCHEMA = ("inv_date date, total_tonnes double, total_value double, invoices bigint, distributors bigint, "
                    "categories bigint")
DAILY_TONNES_SCHEMA = "inv_date date, kg decimal(34,6)"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def read_daily_category_totals(spark: SparkSession, result_root: str) -> DataFrame:
    return versions.read_version(spark, result_root, _schema(spark, DAILY_CATEGORY_SCHEMA))


def read_daily_kpis(spark: SparkSession, result_root: str) -> DataFrame:
    return versions.read_version(spark, result_root, _schema(spark, DAILY_KPI_SCHEMA))


COMPARISON_SCHEMA = "anchor_date date, anchor_tonnes double, previous_tonnes double, week_tonnes double"


def latest_volume_comparison(spark: SparkSession, result_root: str) -> DataFrame:
    """The current volume comparison, as last written by the daily tonnes stream."""
    return versions.read_version(spark, f"{result_root}/comparison", _schema(spark, COMPARISON_SCHEMA))


def _comparison_from(spark: SparkSession, result_root: str) -> DataFrame:
    """The volume comparison at the latest date of the committed daily tonnes."""
    daily = versions.read_version(spark, result_root, _schema(spark, DAILY_TONNES_SCHEMA))
    anchor = daily.agg(F.max("inv_date")).scalar()
    day = F.col("inv_date")
    return daily.where(day.between(F.date_sub(anchor, 6), anchor)).agg(
        tonnes_of(F.sum(F.when(day == anchor, F.col("kg")))).alias("anchor_tonnes"),
        tonnes_of(F.sum(F.when(day == F.date_sub(anchor, 1), F.col("kg")))).alias("previous_tonnes"),
        tonnes_of(F.sum("kg")).alias("week_tonnes"),
    ).select(anchor.alias("anchor_date"), "anchor_tonnes", "previous_tonnes", "week_tonnes")
