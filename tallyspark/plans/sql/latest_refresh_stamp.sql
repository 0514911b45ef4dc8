-- Per extract file: newest valid 14-digit UTC stamp, and that stamp in Indian time.
WITH r AS (
  SELECT file_path,
    CASE WHEN regexp_full_match(mdtm, '[0-9]{14}') THEN try_strptime(mdtm, '%Y%m%d%H%M%S') END AS ts
  FROM extract_runs
), f AS (SELECT file_path, max(ts) AS last_modified, count(*) AS runs FROM r GROUP BY file_path)
SELECT file_path, CAST(last_modified AS TIMESTAMPTZ) AS last_modified,
  strftime(timezone('Asia/Kolkata', CAST(last_modified AS TIMESTAMPTZ)), '%d %b %Y, %I:%M:%S %p') || ' IST' AS refreshed_text,
  runs
FROM f
