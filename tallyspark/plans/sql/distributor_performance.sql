-- reads: prepared
-- Performance by distributor, warehouse, ASM and SO; lines without a code left out.
WITH base AS (SELECT * FROM prepared WHERE bp_code IS NOT NULL),
g AS (SELECT bp_code, bp_name, whs_code, asm, so, coalesce(CAST(sum(net_value) AS DOUBLE), 0) AS total_value, coalesce(CAST(sum(qty_cases) AS DOUBLE), 0) AS total_cases, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS total_tonnes, count(DISTINCT product_category) AS products_category FROM base GROUP BY bp_code, bp_name, whs_code, asm, so),
s AS (SELECT bp_code, bp_name, whs_code, asm, so, string_agg(product_group, ', ' ORDER BY first_seq, product_group) AS sku, count(*) AS n_skus
   FROM (SELECT bp_code, bp_name, whs_code, asm, so, product_group, min(line_seq) AS first_seq FROM base GROUP BY bp_code, bp_name, whs_code, asm, so, product_group) f
   GROUP BY bp_code, bp_name, whs_code, asm, so)
SELECT g.bp_code, g.bp_name, g.whs_code, g.asm, g.so, g.total_value, g.total_cases, g.total_tonnes, g.products_category, s.sku FROM g JOIN s USING (bp_code, bp_name, whs_code, asm, so)
