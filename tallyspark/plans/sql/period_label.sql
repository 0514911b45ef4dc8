-- reads: prepared
-- Periods present, numeric ones first in numeric order.
WITH p AS (SELECT DISTINCT jc_period FROM prepared WHERE bp_code IS NOT NULL)
SELECT 'JC Periods: ' || string_agg(jc_period, ', ' ORDER BY TRY_CAST(jc_period AS BIGINT) IS NULL, TRY_CAST(jc_period AS BIGINT), jc_period) AS label, count(*) AS n_periods FROM p
