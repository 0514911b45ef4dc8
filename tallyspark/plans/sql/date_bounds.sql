-- reads: prepared
-- Date picker bounds for the Central region.
SELECT min(inv_date) AS min_date, max(inv_date) AS max_date FROM prepared WHERE rgm = 'Central'
