-- reads: prepared
-- Hierarchy members under two or more parents.
WITH t AS (
  SELECT DISTINCT 'so' AS hierarchy_level, so AS member_name, asm AS parent FROM prepared
  UNION SELECT DISTINCT 'asm', asm, dsm FROM prepared
  UNION SELECT DISTINCT 'dsm', dsm, rgm FROM prepared)
SELECT hierarchy_level, member_name, count(*) AS parents, string_agg(parent, ', ' ORDER BY parent COLLATE "C") AS parent_list
FROM t GROUP BY hierarchy_level, member_name HAVING count(*) >= 2
