-- reads: prepared
-- Volume comparison per user on their own latest day.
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
latest AS (SELECT username, max(inv_date) AS anchor_date FROM scope GROUP BY username)
SELECT l.username, l.anchor_date,
  coalesce(CAST(sum(s.qty_kg) FILTER (WHERE s.inv_date = l.anchor_date) AS DOUBLE), 0) / 1000.0 AS anchor_tonnes,
  coalesce(CAST(sum(s.qty_kg) FILTER (WHERE s.inv_date = l.anchor_date - 1) AS DOUBLE), 0) / 1000.0 AS previous_tonnes,
  coalesce(CAST(sum(s.qty_kg) FILTER (WHERE s.inv_date BETWEEN l.anchor_date - 6 AND l.anchor_date) AS DOUBLE), 0) / 1000.0 AS week_tonnes
FROM latest l JOIN scope s USING (username)
GROUP BY l.username, l.anchor_date
