"""A small hand-worked sales extract with edge cases.

All rows, names and values are made up for the tests.  Line 10 has an
impossible date and line 11 none, so preparation keeps nine rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES = [
    (1, "2024-03-10", "I1", "B1", "Acme", "R1", "D1", "A1", "S1", "GT", "W1", "Oil", "Tin", 3, "1,500", "1,50,000", "10"),
    (2, "2024-03-10", "I1", "B1", "Acme", "R1", "D1", "A1", "S1", "GT", "W1", "Oil", "Pouch", 3, "500", "50000", "5"),
    (3, "2024-03-10", "I2", "B2", "Acme", "R1", "D1", "A2", "S1", "MT", "W1", "Oil", "Tin", 3, "250", "25000", "2"),
    (4, "2024-03-10", "I3", None, None, "R1", "D2", None, "S2", "GT", "W2", "Soap", "Bar", 3, "100", "999.5", "1"),
    (5, "2024-03-09", "I4", "B3", "Best", "R2", "D3", "A3", "S3", "GT", "W2", "Soap", "Bar", 3, "-200", "-20000", "-2"),
    (6, "2024-03-04", "I5", "B3", "Best", "R2", "D3", "A3", "S3", "GT", "W2", None, None, 3, "1000", "1,00,00,000", "8"),
    (7, "2024-03-03", None, "B1", "Acme", "R1", "D1", "A1", "S1", "GT", "W1", "Oil", "Jar", 3, "4000", "400000", "40"),
    (8, "2024-02-10", "I6", "B1", "Acme", "R1", "D1", "A1", "S1", "GT", "W1", "Ghee", "Jar", 2, "3000", "abc", "30"),
    (9, "2024-02-11", "I7", "B4", "Cord", "R2", "D3", "A3", "S3", "MT", "W2", "Ghee", "Jar", 10, None, "500", None),
    (10, "2024-02-30", "I8", "B1", "Acme", "R1", "D1", "A1", "S1", "GT", "W1", "Oil", "Tin", 3, "9999", "9999", "9"),
    (11, None, "I9", "B1", "Acme", "R1", "D1", "A1", "S1", "GT", "W1", "Oil", "Tin", 3, "9999", "9999", "9"),
]
LINE_SCHEMA = (
    "line_seq bigint, inv_date string, inv_num string, bp_code string, bp_name string, rgm string, dsm string, "
    "asm string, so string, customer_class string, whs_code string, product_category string, product_group string, "
    "jc_period int, qty_kg string, net_value string, qty_cases string"
)
CATEGORY_MAP = [("Oil", "Edible Oil"), ("Ghee", "Edible Oil"), ("Soap", None), ("Edible Oil", "Foods")]
MAP_SCHEMA = "product_category string, updated_category string"


def lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def category_map(spark: SparkSession, extra: list[tuple] = ()) -> DataFrame:
    return spark.createDataFrame(CATEGORY_MAP + list(extra), MAP_SCHEMA)
