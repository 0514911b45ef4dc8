-- Health of the category map.
WITH k AS (SELECT product_category, count(*) AS map_rows, count(DISTINCT updated_category) AS distinct_targets FROM category_map GROUP BY product_category)
SELECT k.product_category, k.map_rows, k.distinct_targets,
  EXISTS (SELECT 1 FROM category_map m JOIN category_map k2 ON m.updated_category = k2.product_category
          WHERE m.product_category IS NOT DISTINCT FROM k.product_category AND k2.product_category IS DISTINCT FROM k.product_category) AS chained,
  EXISTS (SELECT 1 FROM invoice_lines l WHERE l.product_category IS NOT DISTINCT FROM k.product_category) AS in_data
FROM k
