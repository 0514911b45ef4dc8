-- reads: prepared
-- Names that differ from a user's grants only in case or outer white space.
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
d AS (
  SELECT 'RGM' AS role, rgm AS v, qty_kg FROM prepared UNION ALL SELECT 'DSM', dsm, qty_kg FROM prepared
  UNION ALL SELECT 'ASM', asm, qty_kg FROM prepared UNION ALL SELECT 'SO', so, qty_kg FROM prepared
),
s AS (SELECT role, v, count(*) AS lines, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS tonnes FROM d GROUP BY role, v),
alike AS (
  SELECT u.username, s.v AS data_value, u.role, s.lines, s.tonnes, u.grants,
    list_sort(list_filter(u.grants, lambda g: lower(trim(g, chr(32) || chr(9) || chr(10) || chr(13))) = lower(trim(s.v, chr(32) || chr(9) || chr(10) || chr(13))))) AS near
  FROM users u JOIN s ON s.role = u.role
)
SELECT username, data_value, role, near[1] AS grant_value, lines, tonnes FROM alike WHERE len(near) > 0 AND NOT list_contains(grants, data_value)
