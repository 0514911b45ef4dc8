-- reads: prepared
-- The latest day at each refresh: its figures from lines posted by then, and from all lines.
WITH refreshes AS (
  SELECT DISTINCT try_strptime(mdtm, '%Y%m%d%H%M%S') AS refreshed_at FROM extract_runs
  WHERE byte_size > 0 AND regexp_full_match(mdtm, '[0-9]{14}')
), days AS (
  SELECT r.refreshed_at, max(p.inv_date) AS shown_date FROM refreshes r JOIN prepared p ON p.posted_at <= r.refreshed_at GROUP BY 1
)
SELECT d.refreshed_at, d.shown_date,
  coalesce(CAST(sum(p.qty_kg) FILTER (p.posted_at <= d.refreshed_at) AS DOUBLE), 0) / 1000.0 AS shown_tonnes,
  coalesce(CAST(sum(p.qty_kg) AS DOUBLE), 0) / 1000.0 AS final_tonnes,
  count(DISTINCT p.inv_num) FILTER (p.posted_at <= d.refreshed_at) AS shown_invoices,
  count(DISTINCT p.inv_num) AS final_invoices
FROM days d JOIN prepared p ON p.inv_date = d.shown_date
GROUP BY d.refreshed_at, d.shown_date
