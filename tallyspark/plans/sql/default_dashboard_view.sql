-- reads: prepared
-- Product report on the latest invoice date.
WITH base AS (SELECT * FROM prepared WHERE inv_date = (SELECT max(inv_date) FROM prepared)),
g AS (SELECT product_category, coalesce(CAST(sum(net_value) AS DOUBLE), 0) AS total_value, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS total_tonnes, count(DISTINCT bp_name) AS distributors_billed FROM base GROUP BY product_category),
s AS (SELECT product_category, string_agg(product_group, ', ' ORDER BY first_seq, product_group) AS sku, count(*) AS n_skus
   FROM (SELECT product_category, product_group, min(line_seq) AS first_seq FROM base GROUP BY product_category, product_group) f
   GROUP BY product_category)
SELECT g.product_category, g.total_value, g.total_tonnes, g.distributors_billed, s.sku,
  CAST(row_number() OVER (ORDER BY g.total_tonnes DESC, g.product_category COLLATE "C") AS INTEGER) AS display_rank
FROM g JOIN s USING (product_category)
