-- Raw lines without a valid date, with the reason.
SELECT line_seq, inv_date, inv_num, bp_code, bp_name, rgm, dsm, asm, so, customer_class, cust_type, whs_code, document_type, product_category, product_group, brand, jc_period, qty_kg, net_value, qty_units, qty_cases, posted_at, CASE WHEN inv_date IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM invoice_lines WHERE NOT (regexp_full_match(inv_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(inv_date, '0000') AND TRY_CAST(inv_date AS DATE) IS NOT NULL) OR inv_date IS NULL
