-- reads: prepared
-- Distributor report per user.
WITH j AS (
  SELECT username, display_name, role, CASE WHEN json_valid(filter_value) THEN filter_value END AS fv
  FROM user_accounts
),
users AS (SELECT username, display_name, role,
  CASE json_type(fv)
    WHEN 'VARCHAR' THEN [fv ->> '$']
    WHEN 'ARRAY' THEN list_transform(
      list_filter(CAST(json_extract(fv, '$[*]') AS JSON[]), lambda x: json_type(x) = 'VARCHAR'),
      lambda x: x ->> '$')
  END AS grants
FROM j),
scope AS (
  SELECT u.username, p.line_seq, p.inv_date, p.inv_num, p.bp_code, p.bp_name, p.rgm, p.dsm, p.asm, p.so, p.customer_class, p.cust_type, p.whs_code, p.document_type, p.product_category, p.product_group, p.brand, p.jc_period, p.qty_kg, p.net_value, p.qty_units, p.qty_cases, p.posted_at
  FROM users u JOIN prepared p ON
    u.role IN ('SUPER_ADMIN', 'ADMIN')
    OR (u.role = 'RGM' AND list_contains(u.grants, p.rgm))
    OR (u.role = 'DSM' AND list_contains(u.grants, p.dsm))
    OR (u.role = 'ASM' AND list_contains(u.grants, p.asm))
    OR (u.role = 'SO' AND list_contains(u.grants, p.so))
),
coded AS (SELECT * FROM scope WHERE bp_code IS NOT NULL)
SELECT g.username, g.bp_code, g.bp_name, g.whs_code, g.asm, g.so, g.total_value, g.total_cases, g.total_tonnes, g.products_category, s.sku
FROM (SELECT username, bp_code, bp_name, whs_code, asm, so, coalesce(CAST(sum(net_value) AS DOUBLE), 0) AS total_value, coalesce(CAST(sum(qty_cases) AS DOUBLE), 0) AS total_cases, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS total_tonnes, count(DISTINCT product_category) AS products_category
      FROM coded GROUP BY username, bp_code, bp_name, whs_code, asm, so) g
JOIN (SELECT username, bp_code, bp_name, whs_code, asm, so, string_agg(product_group, ', ' ORDER BY first_seq, product_group) AS sku
   FROM (SELECT username, bp_code, bp_name, whs_code, asm, so, product_group, min(line_seq) AS first_seq FROM coded GROUP BY username, bp_code, bp_name, whs_code, asm, so, product_group) f
   GROUP BY username, bp_code, bp_name, whs_code, asm, so) s USING (username, bp_code, bp_name, whs_code, asm, so)
