-- The four measures as decimals.
SELECT line_seq,
  TRY_CAST(replace(qty_kg, ',', '') AS DECIMAL(24, 6)) AS qty_kg,
  TRY_CAST(replace(net_value, ',', '') AS DECIMAL(24, 6)) AS net_value,
  TRY_CAST(replace(qty_units, ',', '') AS DECIMAL(24, 6)) AS qty_units,
  TRY_CAST(replace(qty_cases, ',', '') AS DECIMAL(24, 6)) AS qty_cases
FROM invoice_lines
