-- reads: prepared
-- Each distributor's product groups in first-seen order.
SELECT bp_code, sku, n_skus FROM (SELECT bp_code, string_agg(product_group, ', ' ORDER BY first_seq, product_group) AS sku, count(*) AS n_skus
   FROM (SELECT bp_code, product_group, min(line_seq) AS first_seq FROM (SELECT * FROM prepared WHERE bp_code IS NOT NULL) GROUP BY bp_code, product_group) f
   GROUP BY bp_code) s
