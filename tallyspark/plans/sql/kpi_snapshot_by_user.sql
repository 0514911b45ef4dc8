-- reads: prepared
-- Headline KPIs per user over their own territory.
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
)
SELECT u.username,
  coalesce(k.total_tonnes, 0) AS total_tonnes, coalesce(k.total_value, 0) AS total_value,
  coalesce(k.invoices, 0) AS invoices, coalesce(k.distributors, 0) AS distributors, coalesce(k.categories, 0) AS categories
FROM users u LEFT JOIN (
  SELECT username, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS total_tonnes, coalesce(CAST(sum(net_value) AS DOUBLE), 0) AS total_value, count(DISTINCT inv_num) AS invoices,
    count(DISTINCT bp_code) AS distributors, count(DISTINCT product_category) AS categories
  FROM scope GROUP BY username) k USING (username)
