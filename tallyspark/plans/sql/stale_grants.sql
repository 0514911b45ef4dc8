-- reads: prepared
-- Grants whose value no longer occurs in the user's hierarchy column.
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
g AS (SELECT DISTINCT u.username, u.role, unnest(u.grants) AS grant_value FROM users u WHERE u.role IN ('RGM', 'DSM', 'ASM', 'SO')),
present AS (
  SELECT DISTINCT 'RGM' AS role, rgm AS v FROM prepared UNION SELECT DISTINCT 'DSM', dsm FROM prepared
  UNION SELECT DISTINCT 'ASM', asm FROM prepared UNION SELECT DISTINCT 'SO', so FROM prepared)
SELECT username, role, grant_value FROM g
WHERE grant_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM present p WHERE p.role = g.role AND p.v = g.grant_value)
