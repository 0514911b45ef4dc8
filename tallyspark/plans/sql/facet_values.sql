-- reads: prepared
-- Filter options under rgm = North and dsm in (North-D1, North-D2).
SELECT DISTINCT 'rgm' AS facet, rgm AS facet_value FROM prepared
UNION SELECT DISTINCT 'dsm', dsm FROM prepared WHERE rgm IN ('North')
UNION SELECT DISTINCT 'asm', asm FROM prepared WHERE rgm IN ('North') AND dsm IN ('North-D1', 'North-D2')
UNION SELECT DISTINCT 'customer_class', customer_class FROM prepared WHERE rgm IN ('North') AND dsm IN ('North-D1', 'North-D2')
UNION SELECT DISTINCT 'so', so FROM prepared WHERE rgm IN ('North') AND dsm IN ('North-D1', 'North-D2')
UNION SELECT DISTINCT 'jc_period', jc_period FROM prepared WHERE rgm IN ('North') AND dsm IN ('North-D1', 'North-D2')
