"""Column names, types and labels of the sales data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw invoice-line columns under the conformed names, in file order.
RAW_COLUMNS = [
    "line_seq", "inv_date", "inv_num", "bp_code", "bp_name", "rgm", "dsm", "asm", "so",
    "customer_class", "cust_type", "whs_code", "document_type", "product_category",
    "product_group", "brand", "jc_period", "qty_kg", "net_value", "qty_units", "qty_cases",
    "posted_at",
]

# Conformed name -> column name used by the ERP extract.
SOURCE_NAMES = {
    "inv_date": "InvDate",
    "inv_num": "InvNum",
    "bp_code": "BP Code",
    "bp_name": "BP Name",
    "rgm": "RGM",
    "dsm": "DSM",
    "asm": "ASM",
    "so": "SO",
    "customer_class": "CustomerClass",
    "cust_type": "CustType",
    "whs_code": "WhsCode",
    "document_type": "DocumentType",
    "product_category": "ProductCategory",
    "product_group": "ProductGroup",
    "brand": "Brand",
    "jc_period": "JCPeriodNum",
    "qty_kg": "PrimaryQtyInLtrs/Kgs",
    "net_value": "PrimaryLineTotalBeforeTax",
    "qty_units": "PrimaryQtyinNos",
    "qty_cases": "PrimaryQtyinCases/Bags",
}

# Columns the extract may lack; every other named column is required.
OPTIONAL_COLUMNS = ["document_type", "cust_type", "brand", "jc_period", "qty_units"]

# The four text measures parsed into decimals.
MEASURE_COLUMNS = ["qty_kg", "net_value", "qty_units", "qty_cases"]
MEASURE_TYPE = T.DecimalType(24, 6)

# Dimension columns whose nulls become the value 'Unknown'.
UNKNOWN = "Unknown"
FILLED_DIMENSIONS = [
    "bp_name", "rgm", "dsm", "asm", "so", "customer_class", "cust_type", "whs_code",
    "document_type", "product_category", "product_group", "brand", "jc_period",
]

# Prepared sales table, in column order.
PREPARED_COLUMNS = RAW_COLUMNS

# Sales hierarchy, top down; also the row-scope column of each scoped role.
HIERARCHY = ["rgm", "dsm", "asm", "so"]
ROLE_SCOPE_COLUMN = {"RGM": "rgm", "DSM": "dsm", "ASM": "asm", "SO": "so"}
ADMIN_ROLES = ["SUPER_ADMIN", "ADMIN"]
ASSIGNABLE_ROLES = ["ADMIN", "RGM", "DSM", "ASM", "SO"]
PROTECTED_USER = "superadmin"

# Cascading dashboard filters, in the order they are offered.
FACETS = ["rgm", "dsm", "asm", "customer_class", "so", "jc_period"]

# Filters each role is offered; every role also gets the so and jc_period filters.
ROLE_FACETS = {
    "SUPER_ADMIN": ["rgm", "dsm", "asm", "customer_class", "so", "jc_period"],
    "ADMIN": ["rgm", "dsm", "asm", "customer_class", "so", "jc_period"],
    "RGM": ["dsm", "asm", "customer_class", "so", "jc_period"],
    "DSM": ["dsm", "asm", "customer_class", "so", "jc_period"],
    "ASM": ["asm", "customer_class", "so", "jc_period"],
    "SO": ["so", "jc_period"],
}

# Views each role may open; Product, Distributor, Trend and Whole Data are open to all.
COMMON_VIEWS = ["Product", "Distributor", "Trend", "Whole Data"]
ROLE_VIEWS = {
    "SUPER_ADMIN": COMMON_VIEWS + ["DSM", "ASM", "SO"],
    "ADMIN": COMMON_VIEWS + ["DSM", "ASM", "SO"],
    "RGM": COMMON_VIEWS + ["DSM", "ASM", "SO"],
    "DSM": COMMON_VIEWS + ["ASM", "SO"],
    "ASM": COMMON_VIEWS + ["ASM", "SO"],
    "SO": COMMON_VIEWS + ["SO"],
}

# Journey-cycle periods: 28-day periods from 1 April.
PERIODS = [str(p) for p in range(1, 14)]

# Report column labels used in CSV headers and chat digests.
REPORT_LABELS = {
    **SOURCE_NAMES,
    "total_value": "Total_Value",
    "total_cases": "Total_cases",
    "total_tonnes": "Total_Tonnes",
    "distributors_billed": "Distributors_Billed",
    "products_category": "Products_Category",
    "sku": "SKU",
    "grand_total": "Grand Total",
    **{f"jc_{p}": p for p in PERIODS},
    "jc_unknown": UNKNOWN,
}

RAW_SCHEMA = T.StructType([
    T.StructField("line_seq", T.LongType()),
    T.StructField("inv_date", T.StringType()),
    T.StructField("inv_num", T.StringType()),
    T.StructField("bp_code", T.StringType()),
    T.StructField("bp_name", T.StringType()),
    T.StructField("rgm", T.StringType()),
    T.StructField("dsm", T.StringType()),
    T.StructField("asm", T.StringType()),
    T.StructField("so", T.StringType()),
    T.StructField("customer_class", T.StringType()),
    T.StructField("cust_type", T.StringType()),
    T.StructField("whs_code", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("jc_period", T.IntegerType()),
    T.StructField("qty_kg", T.StringType()),
    T.StructField("net_value", T.StringType()),
    T.StructField("qty_units", T.StringType()),
    T.StructField("qty_cases", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
])

PREPARED_SCHEMA = T.StructType([
    T.StructField("line_seq", T.LongType()),
    T.StructField("inv_date", T.DateType()),
    *[T.StructField(c, T.StringType()) for c in (
        "inv_num", "bp_code", "bp_name", "rgm", "dsm", "asm", "so", "customer_class", "cust_type", "whs_code",
        "document_type", "product_category", "product_group", "brand", "jc_period")],
    *[T.StructField(c, MEASURE_TYPE) for c in ("qty_kg", "net_value", "qty_units", "qty_cases")],
    T.StructField("posted_at", T.TimestampType()),
])
