-- Prepared sales lines: one-hop category remap (a repeated map key repeats
-- the line), strict yyyy-M-d dates, comma-stripped decimal measures and
-- 'Unknown' for missing dimension values.
SELECT
  l.line_seq,
  TRY_CAST(l.inv_date AS DATE) AS inv_date,
  l.inv_num,
  l.bp_code,
  coalesce(l.bp_name, 'Unknown') AS bp_name,
  coalesce(l.rgm, 'Unknown') AS rgm,
  coalesce(l.dsm, 'Unknown') AS dsm,
  coalesce(l.asm, 'Unknown') AS asm,
  coalesce(l.so, 'Unknown') AS so,
  coalesce(l.customer_class, 'Unknown') AS customer_class,
  coalesce(l.cust_type, 'Unknown') AS cust_type,
  coalesce(l.whs_code, 'Unknown') AS whs_code,
  coalesce(l.document_type, 'Unknown') AS document_type,
  coalesce(m.updated_category, l.product_category, 'Unknown') AS product_category,
  coalesce(l.product_group, 'Unknown') AS product_group,
  coalesce(l.brand, 'Unknown') AS brand,
  coalesce(CAST(l.jc_period AS VARCHAR), 'Unknown') AS jc_period,
  TRY_CAST(replace(l.qty_kg, ',', '') AS DECIMAL(24, 6)) AS qty_kg,
  TRY_CAST(replace(l.net_value, ',', '') AS DECIMAL(24, 6)) AS net_value,
  TRY_CAST(replace(l.qty_units, ',', '') AS DECIMAL(24, 6)) AS qty_units,
  TRY_CAST(replace(l.qty_cases, ',', '') AS DECIMAL(24, 6)) AS qty_cases,
  l.posted_at
FROM invoice_lines l
LEFT JOIN category_map m ON l.product_category IS NOT DISTINCT FROM m.product_category
WHERE regexp_full_match(l.inv_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND NOT starts_with(l.inv_date, '0000')
  AND TRY_CAST(l.inv_date AS DATE) IS NOT NULL
