-- Missing and unparseable values per raw column.
SELECT 'inv_date' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE inv_date IS NULL) AS null_values, count(*) FILTER (WHERE inv_date IS NOT NULL AND NOT (regexp_full_match(inv_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(inv_date, '0000') AND TRY_CAST(inv_date AS DATE) IS NOT NULL)) AS bad_values FROM invoice_lines
UNION ALL SELECT 'inv_num' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE inv_num IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'bp_code' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE bp_code IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'bp_name' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE bp_name IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'rgm' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE rgm IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'dsm' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE dsm IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'asm' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE asm IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'so' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE so IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'customer_class' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE customer_class IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'cust_type' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE cust_type IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'whs_code' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE whs_code IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'document_type' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE document_type IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'product_category' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE product_category IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'product_group' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE product_group IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'brand' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE brand IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'jc_period' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE jc_period IS NULL) AS null_values, 0 AS bad_values FROM invoice_lines
UNION ALL SELECT 'qty_kg' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE qty_kg IS NULL) AS null_values, count(*) FILTER (WHERE qty_kg IS NOT NULL AND TRY_CAST(replace(qty_kg, ',', '') AS DECIMAL(24, 6)) IS NULL) AS bad_values FROM invoice_lines
UNION ALL SELECT 'net_value' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE net_value IS NULL) AS null_values, count(*) FILTER (WHERE net_value IS NOT NULL AND TRY_CAST(replace(net_value, ',', '') AS DECIMAL(24, 6)) IS NULL) AS bad_values FROM invoice_lines
UNION ALL SELECT 'qty_units' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE qty_units IS NULL) AS null_values, count(*) FILTER (WHERE qty_units IS NOT NULL AND TRY_CAST(replace(qty_units, ',', '') AS DECIMAL(24, 6)) IS NULL) AS bad_values FROM invoice_lines
UNION ALL SELECT 'qty_cases' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE qty_cases IS NULL) AS null_values, count(*) FILTER (WHERE qty_cases IS NOT NULL AND TRY_CAST(replace(qty_cases, ',', '') AS DECIMAL(24, 6)) IS NULL) AS bad_values FROM invoice_lines
