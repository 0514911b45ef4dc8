-- reads: prepared
-- Performance by ASM.
WITH base AS (SELECT * FROM prepared),
g AS (SELECT asm, coalesce(CAST(sum(net_value) AS DOUBLE), 0) AS total_value, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS total_tonnes, count(DISTINCT bp_code) AS distributors_billed FROM base GROUP BY asm)
SELECT g.asm, g.total_value, g.total_tonnes, g.distributors_billed FROM g
