-- reads: prepared
-- Distributor trend totals in display order.
WITH t AS (SELECT bp_name, bp_code, coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 AS grand_total FROM prepared WHERE bp_code IS NOT NULL GROUP BY bp_name, bp_code)
SELECT CAST(row_number() OVER (ORDER BY grand_total DESC, bp_name COLLATE "C", bp_code COLLATE "C") AS INTEGER) AS display_rank, bp_name, bp_code, grand_total FROM t
