-- reads: prepared
-- Products that most of an officer's other distributors buy and this one never did.
WITH m AS (SELECT DISTINCT so, bp_code FROM prepared WHERE bp_code IS NOT NULL AND so <> 'Unknown'),
b AS (SELECT DISTINCT bp_code, product_group FROM prepared WHERE bp_code IS NOT NULL AND product_group <> 'Unknown'),
p AS (SELECT m.so, m.bp_code, g.product_group FROM m CROSS JOIN (SELECT DISTINCT product_group FROM b) g),
c AS (
  SELECT p.so, p.bp_code, p.product_group,
    (SELECT count(*) FROM m o WHERE o.so = p.so AND o.bp_code <> p.bp_code) AS other_distributors,
    (SELECT count(*) FROM m o JOIN b ON b.bp_code = o.bp_code
     WHERE o.so = p.so AND o.bp_code <> p.bp_code AND b.product_group = p.product_group) AS buyers
  FROM p WHERE (p.bp_code, p.product_group) NOT IN (SELECT bp_code, product_group FROM b)
)
SELECT so, bp_code, product_group, other_distributors, buyers FROM c WHERE 2 * buyers > other_distributors
