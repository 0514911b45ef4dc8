-- reads: prepared
-- Per saved request: permission status, resolved date window, lines and tonnes.
WITH j AS (
  SELECT username, display_name, role, CASE WHEN json_valid(filter_value) THEN filter_value END AS fv
  FROM user_accounts
),
users AS (SELECT username, display_name, role,
  CASE json_type(fv)
    WHEN 'VARCHAR' THEN [fv ->> '$']
    WHEN 'ARRAY' THEN list_transform(
      list_filter(CAST(json_extract(fv, '$[*]') AS JSON[]), lambda x: json_type(x) = 'VARCHAR'),
      lambda x: x ->> '$')
  END AS grants
FROM j),
r AS (
  SELECT q.*, u.role, u.grants, u.username IS NOT NULL AS known,
    CASE WHEN u.role IN ('SUPER_ADMIN', 'ADMIN') THEN ['rgm', 'dsm', 'asm', 'customer_class', 'so', 'jc_period']
         WHEN u.role IN ('RGM', 'DSM') THEN ['dsm', 'asm', 'customer_class', 'so', 'jc_period']
         WHEN u.role = 'ASM' THEN ['asm', 'customer_class', 'so', 'jc_period']
         ELSE ['so', 'jc_period'] END AS offered,
    CASE WHEN u.role IN ('SUPER_ADMIN', 'ADMIN', 'RGM') THEN ['Product', 'Distributor', 'Trend', 'Whole Data', 'DSM', 'ASM', 'SO']
         WHEN u.role IN ('DSM', 'ASM') THEN ['Product', 'Distributor', 'Trend', 'Whole Data', 'ASM', 'SO']
         WHEN u.role = 'SO' THEN ['Product', 'Distributor', 'Trend', 'Whole Data', 'SO']
         ELSE ['Product', 'Distributor', 'Trend', 'Whole Data'] END AS views
  FROM report_requests q LEFT JOIN users u ON q.username = u.username
),
s AS (
  SELECT request_id, use_dates, start_date, end_date, role, grants,
    rgm_sel, dsm_sel, asm_sel, class_sel, so_sel, jc_sel,
    CASE WHEN NOT known THEN 'unknown_user'
         WHEN NOT list_contains(views, view_name)
           OR (coalesce(len(rgm_sel), 0) > 0 AND NOT list_contains(offered, 'rgm'))
           OR (coalesce(len(dsm_sel), 0) > 0 AND NOT list_contains(offered, 'dsm'))
           OR (coalesce(len(asm_sel), 0) > 0 AND NOT list_contains(offered, 'asm'))
           OR (coalesce(len(class_sel), 0) > 0 AND NOT list_contains(offered, 'customer_class'))
           OR (coalesce(len(so_sel), 0) > 0 AND NOT list_contains(offered, 'so'))
           OR (coalesce(len(jc_sel), 0) > 0 AND NOT list_contains(offered, 'jc_period'))
         THEN 'forbidden' ELSE 'ok' END AS status
  FROM r
),
sel AS (
  SELECT s.request_id, p.inv_date, p.qty_kg
  FROM s JOIN prepared p ON
    (s.role IN ('SUPER_ADMIN', 'ADMIN')
     OR (s.role = 'RGM' AND list_contains(s.grants, p.rgm))
     OR (s.role = 'DSM' AND list_contains(s.grants, p.dsm))
     OR (s.role = 'ASM' AND list_contains(s.grants, p.asm))
     OR (s.role = 'SO' AND list_contains(s.grants, p.so)))
    AND (coalesce(len(s.rgm_sel), 0) = 0 OR list_contains(s.rgm_sel, p.rgm))
    AND (coalesce(len(s.dsm_sel), 0) = 0 OR list_contains(s.dsm_sel, p.dsm))
    AND (coalesce(len(s.asm_sel), 0) = 0 OR list_contains(s.asm_sel, p.asm))
    AND (coalesce(len(s.class_sel), 0) = 0 OR list_contains(s.class_sel, p.customer_class))
    AND (coalesce(len(s.so_sel), 0) = 0 OR list_contains(s.so_sel, p.so))
    AND (coalesce(len(s.jc_sel), 0) = 0 OR list_contains(s.jc_sel, p.jc_period))
  WHERE s.status = 'ok'
),
w AS (
  SELECT s.request_id, s.status,
    CASE WHEN s.status = 'ok' AND s.use_dates THEN coalesce(s.end_date, (SELECT max(inv_date) FROM sel WHERE sel.request_id = s.request_id)) END AS end_used,
    s.start_date, s.use_dates
  FROM s
),
w2 AS (SELECT request_id, status, CASE WHEN status = 'ok' AND use_dates THEN coalesce(start_date, end_used) END AS start_used, end_used FROM w)
SELECT w2.request_id, w2.status, w2.start_used, w2.end_used,
  CASE WHEN w2.status = 'ok' THEN (SELECT count(*) FROM sel WHERE sel.request_id = w2.request_id
        AND ((w2.start_used IS NULL AND w2.end_used IS NULL) OR sel.inv_date BETWEEN w2.start_used AND w2.end_used)) END AS lines,
  CASE WHEN w2.status = 'ok' THEN (SELECT coalesce(CAST(sum(qty_kg) AS DOUBLE), 0) / 1000.0 FROM sel WHERE sel.request_id = w2.request_id
        AND ((w2.start_used IS NULL AND w2.end_used IS NULL) OR sel.inv_date BETWEEN w2.start_used AND w2.end_used)) END AS total_tonnes
FROM w2
