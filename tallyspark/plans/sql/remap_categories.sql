-- Raw category beside the one-hop remapped category (no 'Unknown' fill).
SELECT l.line_seq, l.product_category AS original_category, coalesce(m.updated_category, l.product_category) AS product_category
FROM invoice_lines l LEFT JOIN category_map m ON l.product_category IS NOT DISTINCT FROM m.product_category
