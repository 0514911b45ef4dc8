"""Preparation: raw invoice lines to the prepared sales table.

The whole preparation is narrow (scan, broadcast lookup join, projection and
one filter), so the fact table is never shuffled.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.parsing import parse_date_any, parse_measure, period_text
from tallyspark.schema import FILLED_DIMENSIONS, MEASURE_COLUMNS, PREPARED_COLUMNS, RAW_COLUMNS, UNKNOWN
from tallyspark.sources.tables import DataError, conform_schema, usable_category_map

log = logging.getLogger(__name__)

_KEY = "_map_key"
_TARGET = "_map_target"


def check_unique_map_keys(category_map: DataFrame) -> None:
    """Strict loads: reject a category map in which any key repeats."""
    repeated = (
        category_map.groupBy(F.col("product_category")).count().where(F.col("count") > 1).limit(1).count()
    )
    if repeated:
        raise DataError("category map lists a product_category more than once")


def _map_for_join(category_map: DataFrame) -> DataFrame:
    """The map's key and target under private names.

    No broadcast hint: the planner compares the map's estimated size (from
    its file statistics) with ``spark.sql.autoBroadcastJoinThreshold`` and
    broadcasts it when small, which a category list always is; an oversized
    map falls back to a shuffle join, where adaptive execution splits the
    few very large category partitions.
    """
    return category_map.select(F.col("product_category").alias(_KEY), F.col("updated_category").alias(_TARGET))


def remap_categories(lines: DataFrame, category_map: DataFrame | None, keep_original: bool = False) -> DataFrame:
    """Replace product categories by their updated names, one hop only.

    Left join on the category, where a null category matches a null key.
    A key listed n times yields n copies of its lines, as a plain merge does.
    The new name is taken when non-null; targets are never looked up again.
    """
    if keep_original:
        lines = lines.withColumn("original_category", F.col("product_category"))
    if category_map is None:
        return lines
    category_map = usable_category_map(category_map)
    if category_map is None:
        return lines
    m = _map_for_join(category_map)
    joined = lines.join(m, lines["product_category"].eqNullSafe(m[_KEY]), "left")
    return joined.withColumn("product_category", F.coalesce(F.col(_TARGET), F.col("product_category"))).drop(
        _KEY, _TARGET
    )


def parse_invoice_date(df: DataFrame) -> DataFrame:
    """Replace ``inv_date`` by its parsed date; unparseable values become null."""
    return df.withColumn("inv_date", parse_date_any(F.col("inv_date"), df.schema["inv_date"].dataType))


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop lines without a valid invoice date (the only step that removes rows)."""
    return parse_invoice_date(df).where(F.col("inv_date").isNotNull())


def parse_measures(df: DataFrame) -> DataFrame:
    """Parse the four text measures into decimal(24,6); bad values become null."""
    columns = df.columns
    return df.withColumns({c: parse_measure(F.col(c)) for c in MEASURE_COLUMNS if c in columns})


def fill_unknown_keys(df: DataFrame) -> DataFrame:
    """Set null dimension values to 'Unknown'; the period becomes text first."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    for c in FILLED_DIMENSIONS:
        if c not in types:
            continue
        if c == "jc_period":
            text = period_text(F.col(c), types[c])
        elif isinstance(types[c], T.StringType):
            text = F.col(c)
        else:
            text = F.col(c).cast("string")
        fills[c] = F.coalesce(text, F.lit(UNKNOWN))
    return df.withColumns(fills)


def prepare_sales(raw: DataFrame, category_map: DataFrame | None, strict_map: bool = False) -> DataFrame:
    """The prepared sales table: remap, parse and drop dates, parse measures, fill keys.

    The remap runs first so it still sees null categories.  Columns come back
    in the prepared order; unknown extra columns pass through at the end.
    """
    df = conform_schema(raw)
    if strict_map and category_map is not None:
        check_unique_map_keys(category_map)
    df = remap_categories(df, category_map)
    df = drop_undated(df)
    df = parse_measures(df)
    df = fill_unknown_keys(df)
    columns = df.columns
    known = [c for c in PREPARED_COLUMNS if c in columns]
    return df.select(*known, *[c for c in columns if c not in known])


def quarantine_undated_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that preparation drops for their date, with the reason."""
    df = conform_schema(raw)
    parsed = parse_date_any(F.col("inv_date"), df.schema["inv_date"].dataType)
    return df.where(parsed.isNull()).withColumn(
        "reason", F.when(F.col("inv_date").isNull(), F.lit("missing")).otherwise(F.lit("unparseable"))
    )


def prepare_quality_summary(raw: DataFrame) -> DataFrame:
    """Missing and unparseable value counts per raw column, in one scan.

    One global aggregate computes every count (partial aggregation on each
    partition), then the single result row is unpivoted to one row per column.
    """
    df = conform_schema(raw)
    columns = [c for c in RAW_COLUMNS if c in df.columns and c not in ("line_seq", "posted_at")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c == "inv_date":
            bad = F.col(c).isNotNull() & parse_date_any(F.col(c), df.schema[c].dataType).isNull()
        elif c in MEASURE_COLUMNS:
            bad = F.col(c).isNotNull() & parse_measure(F.col(c)).isNull()
        else:
            bad = F.lit(False)
        aggs.append(F.count_if(bad).alias(f"b_{c}"))
    counts = df.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_values"), F.col(f"b_{c}").alias("bad_values"))
            for c in columns
        ])
    )
    return counts.select(F.col("_rows").alias("rows_total"), rows.alias("r")).select(
        F.col("r.column_name").alias("column_name"),
        F.col("rows_total").cast("bigint").alias("rows_total"),
        F.col("r.null_values").cast("bigint").alias("null_values"),
        F.col("r.bad_values").cast("bigint").alias("bad_values"),
    )
