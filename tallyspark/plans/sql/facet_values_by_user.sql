-- reads: prepared
-- Filter options per user, limited to the role's filters.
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
offered AS (
  SELECT username, unnest(CASE
    WHEN role IN ('SUPER_ADMIN', 'ADMIN') THEN ['rgm', 'dsm', 'asm', 'customer_class', 'so', 'jc_period']
    WHEN role IN ('RGM', 'DSM') THEN ['dsm', 'asm', 'customer_class', 'so', 'jc_period']
    WHEN role = 'ASM' THEN ['asm', 'customer_class', 'so', 'jc_period']
    WHEN role = 'SO' THEN ['so', 'jc_period']
    ELSE []::VARCHAR[] END) AS facet
  FROM users),
vals AS (
  SELECT DISTINCT username, 'rgm' AS facet, rgm AS facet_value FROM scope
  UNION SELECT DISTINCT username, 'dsm', dsm FROM scope
  UNION SELECT DISTINCT username, 'asm', asm FROM scope
  UNION SELECT DISTINCT username, 'customer_class', customer_class FROM scope
  UNION SELECT DISTINCT username, 'so', so FROM scope
  UNION SELECT DISTINCT username, 'jc_period', jc_period FROM scope)
SELECT v.username, v.facet, v.facet_value FROM vals v JOIN offered o USING (username, facet)
