-- Raw date text and its strictly parsed date.
SELECT line_seq, inv_date AS inv_date_text, CASE WHEN regexp_full_match(inv_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(inv_date, '0000') AND TRY_CAST(inv_date AS DATE) IS NOT NULL THEN TRY_CAST(inv_date AS DATE) END AS inv_date FROM invoice_lines
