-- Missing dimension values as 'Unknown'.
SELECT line_seq, inv_num, bp_code, coalesce(bp_name, 'Unknown') AS bp_name, coalesce(rgm, 'Unknown') AS rgm, coalesce(dsm, 'Unknown') AS dsm, coalesce(asm, 'Unknown') AS asm, coalesce(so, 'Unknown') AS so, coalesce(customer_class, 'Unknown') AS customer_class, coalesce(cust_type, 'Unknown') AS cust_type, coalesce(whs_code, 'Unknown') AS whs_code, coalesce(document_type, 'Unknown') AS document_type, coalesce(product_category, 'Unknown') AS product_category, coalesce(product_group, 'Unknown') AS product_group, coalesce(brand, 'Unknown') AS brand, coalesce(CAST(jc_period AS VARCHAR), 'Unknown') AS jc_period
FROM invoice_lines
