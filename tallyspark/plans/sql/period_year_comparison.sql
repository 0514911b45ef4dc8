-- reads: prepared
-- Tonnes of every manager by period and April-to-March year, beside the year before.
WITH l AS (
  SELECT 'rgm' AS hierarchy_level, rgm AS member_name, * FROM prepared UNION ALL SELECT 'dsm', dsm, * FROM prepared
  UNION ALL SELECT 'asm', asm, * FROM prepared UNION ALL SELECT 'so', so, * FROM prepared
),
t AS (
  SELECT hierarchy_level, member_name, jc_period, CAST(year(inv_date - INTERVAL 3 MONTH) AS INTEGER) AS sales_year,
    coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS tonnes
  FROM l GROUP BY ALL
),
k AS (
  SELECT hierarchy_level, member_name, jc_period, sales_year FROM t
  UNION SELECT hierarchy_level, member_name, jc_period, sales_year + 1 FROM t WHERE sales_year < (SELECT max(sales_year) FROM t)
)
SELECT k.hierarchy_level, k.member_name, k.jc_period, k.sales_year, coalesce(n.tonnes, 0) AS tonnes, p.tonnes AS prior_tonnes,
  coalesce(n.tonnes, 0) / nullif(p.tonnes, 0) AS ratio
FROM k
LEFT JOIN t n ON (n.hierarchy_level, n.member_name, n.jc_period, n.sales_year) = (k.hierarchy_level, k.member_name, k.jc_period, k.sales_year)
LEFT JOIN t p ON (p.hierarchy_level, p.member_name, p.jc_period, p.sales_year) = (k.hierarchy_level, k.member_name, k.jc_period, k.sales_year - 1)
