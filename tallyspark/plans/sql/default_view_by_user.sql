-- reads: prepared
-- Each user's product report on their territory's latest day.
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
day AS (SELECT s.* FROM scope s JOIN (SELECT username, max(inv_date) AS d FROM scope GROUP BY username) m
        ON s.username = m.username AND s.inv_date = m.d)
SELECT g.username, g.product_category, g.snapshot_date, g.total_value, g.total_tonnes, g.distributors_billed, s.sku
FROM (SELECT username, product_category, max(inv_date) AS snapshot_date, coalesce(CAST(sum(net_value) AS DOUBLE), 0) AS total_value, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS total_tonnes,
        count(DISTINCT bp_name) AS distributors_billed FROM day GROUP BY username, product_category) g
JOIN (SELECT username, product_category, string_agg(product_group, ', ' ORDER BY first_seq, product_group) AS sku
   FROM (SELECT username, product_category, product_group, min(line_seq) AS first_seq FROM day GROUP BY username, product_category, product_group) f
   GROUP BY username, product_category) s USING (username, product_category)
