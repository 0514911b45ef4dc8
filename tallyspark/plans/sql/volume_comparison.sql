-- reads: prepared
-- Tonnes on 2025-11-20, the day before and the week ending on it.
SELECT DATE '2025-11-20' AS anchor_date,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE inv_date = DATE '2025-11-20') AS DOUBLE), 0) / 1000.0 AS anchor_tonnes,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE inv_date = DATE '2025-11-19') AS DOUBLE), 0) / 1000.0 AS previous_tonnes,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE inv_date BETWEEN DATE '2025-11-14' AND DATE '2025-11-20') AS DOUBLE), 0) / 1000.0 AS week_tonnes
FROM prepared
