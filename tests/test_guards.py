"""Input guards: missing date column, empty files, unusable category maps, strict loads."""

from __future__ import annotations

import logging
import os

import pytest

from tallyspark.operators.prepare import prepare_sales
from tallyspark.sources.tables import DataError, conform_schema, read_category_map, read_invoice_lines
from tests import fixtures


def test_missing_date_column_is_a_data_error(spark):
    with pytest.raises(DataError):
        conform_schema(fixtures.lines(spark).drop("inv_date"))


def test_source_column_names_are_conformed(spark):
    raw = fixtures.lines(spark).withColumnsRenamed({"inv_date": "InvDate", "bp_code": "BP Code",
                                                    "qty_kg": "PrimaryQtyInLtrs/Kgs"})
    assert conform_schema(raw).columns[:4] == ["line_seq", "inv_date", "inv_num", "bp_code"]


def test_zero_byte_fact_file_is_a_data_error(spark, scratch):
    path = os.path.join(scratch, "empty.parquet")
    open(path, "wb").close()
    with pytest.raises(DataError):
        read_invoice_lines(spark, path)


def test_zero_byte_map_keeps_original_categories(spark, scratch, caplog):
    path = os.path.join(scratch, "map.parquet")
    open(path, "wb").close()
    with caplog.at_level(logging.WARNING):
        assert read_category_map(spark, path) is None
    assert "keeping original categories" in caplog.text


def test_map_without_its_columns_is_skipped(spark, caplog):
    wrong = spark.createDataFrame([("Oil", "Edible Oil")], "category string, target string")
    with caplog.at_level(logging.WARNING):
        prepared = prepare_sales(fixtures.lines(spark), wrong)
    assert "keeping original categories" in caplog.text
    assert {r.product_category for r in prepared.collect()} == {"Oil", "Soap", "Unknown", "Ghee"}


def test_missing_map_path_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        read_category_map(spark, os.path.join(scratch, "absent.parquet"))


def test_strict_load_rejects_repeated_keys(spark):
    with pytest.raises(DataError):
        prepare_sales(fixtures.lines(spark), fixtures.category_map(spark, [("Soap", None)]), strict_map=True)
    assert prepare_sales(fixtures.lines(spark), fixtures.category_map(spark), strict_map=True).count() == 9
