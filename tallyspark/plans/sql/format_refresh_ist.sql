-- Each extract run's stamp in Indian time; invalid stamps give null.
WITH r AS (
  SELECT run_id, mdtm,
    CAST(CASE WHEN regexp_full_match(mdtm, '[0-9]{14}') THEN try_strptime(mdtm, '%Y%m%d%H%M%S') END AS TIMESTAMPTZ) AS ts
  FROM extract_runs
)
SELECT run_id, mdtm, strftime(timezone('Asia/Kolkata', ts), '%d %b %Y, %I:%M:%S %p') || ' IST' AS refreshed_text FROM r
