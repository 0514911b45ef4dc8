-- reads: prepared
-- Headline KPIs per invoice date.
SELECT inv_date, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS total_tonnes, coalesce(CAST(sum(net_value) AS DOUBLE), 0) AS total_value, count(DISTINCT inv_num) AS invoices, count(DISTINCT bp_code) AS distributors, count(DISTINCT product_category) AS categories FROM prepared GROUP BY inv_date
