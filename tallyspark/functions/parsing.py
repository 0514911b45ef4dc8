"""Column expressions that parse the extract's raw text values.

All are native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schema import MEASURE_TYPE

# Year of four digits, month and day of one or two digits, nothing else.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date_text(text: Column) -> Column:
    """Parse ``yyyy-M-d`` text into a date; anything else gives null.

    The pattern check rejects padding beyond two digits, times of day and
    other layouts; the date cast then rejects impossible dates such as
    30 February.  Year 0 is not a calendar year and is rejected as well.
    The cast is Spark's own date parser, much cheaper than a pattern formatter.
    """
    return F.when(
        text.rlike(DATE_TEXT_PATTERN) & ~text.startswith("0000"),
        text.try_cast("date"),
    )


def parse_date_any(col: Column, data_type: T.DataType) -> Column:
    """Parse a date column whatever its stored type: text, date or timestamp."""
    if isinstance(data_type, T.StringType):
        return parse_date_text(col)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.to_date(col)
    return parse_date_text(col.cast("string"))


def parse_measure(col: Column) -> Column:
    """Parse a measure: drop every comma, then read a decimal rounded to 6 places.

    Handles Indian (``1,23,456.50``) and Western (``123,456.50``) grouping and
    exponents (``1e3``); surrounding white space is ignored.  NaN, infinities,
    other text and magnitudes of 10^18 or more give null.
    """
    return F.replace(col.cast("string"), F.lit(","), F.lit("")).try_cast(MEASURE_TYPE)


def period_text(col: Column, data_type: T.DataType) -> Column:
    """Journey-cycle period as text of its integer digits ('3', never '3.0')."""
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(col == F.floor(col), col.cast("bigint").cast("string")).otherwise(col.cast("string"))
    return col.cast("string")
