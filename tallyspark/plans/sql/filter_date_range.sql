-- reads: prepared
-- Lines dated in March 2025.
SELECT line_seq, inv_date, inv_num, bp_code, bp_name, rgm, dsm, asm, so, customer_class, cust_type, whs_code, document_type, product_category, product_group, brand, jc_period, qty_kg, net_value, qty_units, qty_cases, posted_at FROM prepared WHERE inv_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
