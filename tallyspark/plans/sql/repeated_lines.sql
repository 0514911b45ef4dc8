-- Raw lines identical in every column (nulls equal) that occur more than once.
SELECT line_seq, inv_date, inv_num, bp_code, count(*) AS copies
FROM invoice_lines
GROUP BY line_seq, inv_date, inv_num, bp_code, bp_name, rgm, dsm, asm, so, customer_class, cust_type, whs_code, document_type, product_category, product_group, brand, jc_period, qty_kg, net_value, qty_units, qty_cases, posted_at
HAVING count(*) >= 2
