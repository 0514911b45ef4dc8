-- reads: prepared
-- Volume comparison anchored on every date present.
SELECT d.inv_date AS anchor_date,
  coalesce(CAST(sum(p.qty_kg) FILTER (WHERE p.inv_date = d.inv_date) AS DOUBLE), 0) / 1000.0 AS anchor_tonnes,
  coalesce(CAST(sum(p.qty_kg) FILTER (WHERE p.inv_date = d.inv_date - 1) AS DOUBLE), 0) / 1000.0 AS previous_tonnes,
  coalesce(CAST(sum(p.qty_kg) AS DOUBLE), 0) / 1000.0 AS week_tonnes
FROM (SELECT DISTINCT inv_date FROM prepared) d
JOIN prepared p ON p.inv_date BETWEEN d.inv_date - 6 AND d.inv_date
GROUP BY d.inv_date
