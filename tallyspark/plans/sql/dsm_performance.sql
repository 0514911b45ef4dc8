-- reads: prepared
-- Performance by DSM.
WITH base AS (SELECT * FROM prepared),
g AS (SELECT dsm, coalesce(CAST(sum(net_value) AS DOUBLE), 0) AS total_value, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS total_tonnes, count(DISTINCT bp_code) AS distributors_billed FROM base GROUP BY dsm)
SELECT g.dsm, g.total_value, g.total_tonnes, g.distributors_billed FROM g
