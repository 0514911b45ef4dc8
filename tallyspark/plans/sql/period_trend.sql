-- reads: prepared
-- Distributor tonnes by journey-cycle period.
SELECT bp_name, bp_code,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '1') AS DOUBLE), 0) / 1000.0 AS jc_1,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '2') AS DOUBLE), 0) / 1000.0 AS jc_2,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '3') AS DOUBLE), 0) / 1000.0 AS jc_3,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '4') AS DOUBLE), 0) / 1000.0 AS jc_4,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '5') AS DOUBLE), 0) / 1000.0 AS jc_5,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '6') AS DOUBLE), 0) / 1000.0 AS jc_6,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '7') AS DOUBLE), 0) / 1000.0 AS jc_7,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '8') AS DOUBLE), 0) / 1000.0 AS jc_8,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '9') AS DOUBLE), 0) / 1000.0 AS jc_9,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '10') AS DOUBLE), 0) / 1000.0 AS jc_10,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '11') AS DOUBLE), 0) / 1000.0 AS jc_11,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '12') AS DOUBLE), 0) / 1000.0 AS jc_12,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period = '13') AS DOUBLE), 0) / 1000.0 AS jc_13,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE jc_period NOT IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12', '13')) AS DOUBLE), 0) / 1000.0 AS jc_unknown,
  coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS grand_total
FROM prepared WHERE bp_code IS NOT NULL
GROUP BY bp_name, bp_code
