-- reads: prepared
-- Posting lag per invoice month: lines, lines posted 3 or more days late, largest lag, late tonnes.
SELECT strftime(inv_date, '%Y-%m') AS inv_month,
  count(*) AS lines,
  count(*) FILTER (WHERE date_diff('day', inv_date, CAST(timezone('UTC', posted_at) AS DATE)) >= 3) AS late_lines,
  CAST(max(date_diff('day', inv_date, CAST(timezone('UTC', posted_at) AS DATE))) AS INTEGER) AS max_lag_days,
  coalesce(CAST(sum(qty_kg) FILTER (WHERE date_diff('day', inv_date, CAST(timezone('UTC', posted_at) AS DATE)) >= 3) AS DOUBLE), 0) / 1000.0 AS late_tonnes
FROM prepared GROUP BY 1
