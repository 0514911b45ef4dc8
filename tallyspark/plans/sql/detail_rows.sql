-- reads: prepared
-- Whole-data view of a DSM user with two grants.
SELECT line_seq, inv_date, inv_num, bp_code, bp_name, rgm, dsm, asm, so, customer_class, cust_type, whs_code, document_type, product_category, product_group, brand, jc_period, qty_kg, net_value, qty_units, qty_cases, posted_at FROM prepared WHERE dsm IN ('North-D1', 'North-D2')
