-- reads: prepared
-- Distributors billed under two or more sales officers.
SELECT bp_code, count(DISTINCT so) AS n_so,
  (SELECT string_agg(x, ', ' ORDER BY x COLLATE "C") FROM (SELECT DISTINCT unnest(list(so)) AS x)) AS so_list,
  min(inv_date) AS first_date, max(inv_date) AS last_date
FROM prepared WHERE bp_code IS NOT NULL GROUP BY bp_code HAVING count(DISTINCT so) >= 2
