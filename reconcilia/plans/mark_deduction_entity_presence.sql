-- Whether each employee has mapped source lines and target rows.
SELECT entity, bool_or(s) AS in_source, bool_or(t) AS in_target FROM (
  SELECT entity, true AS s, false AS t FROM (SELECT s.*, lower(CASE WHEN s.associate_id IS NULL OR trim(replace(s.associate_id, chr(160), ' ')) = '' OR lower(trim(replace(s.associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(s.associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END) AS entity,
          COALESCE(e1.v, e2.v, e3.v, e4.v) AS xitem,
          CASE WHEN (CASE WHEN (s.deduction_amount IS NULL OR trim(s.deduction_amount) = '' OR lower(trim(s.deduction_amount)) IN ('nan','none','null')) THEN 0::DECIMAL(38,10) WHEN regexp_full_match((CASE WHEN trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')) END), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST((CASE WHEN trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')) END) AS DECIMAL(38,10)) ELSE 0::DECIMAL(38,10) END) = 0 AND (CASE WHEN (s.deduction_pct IS NULL OR trim(s.deduction_pct) = '' OR lower(trim(s.deduction_pct)) IN ('nan','none','null')) THEN 0::DECIMAL(38,10) WHEN regexp_full_match((CASE WHEN trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')) END), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST((CASE WHEN trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')) END) AS DECIMAL(38,10)) ELSE 0::DECIMAL(38,10) END) <> 0
               THEN (CASE WHEN (s.deduction_pct IS NULL OR trim(s.deduction_pct) = '' OR lower(trim(s.deduction_pct)) IN ('nan','none','null')) THEN 0::DECIMAL(38,10) WHEN regexp_full_match((CASE WHEN trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')) END), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST((CASE WHEN trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(s.deduction_pct, '$', ''), ',', ''), '%', '')) END) AS DECIMAL(38,10)) ELSE 0::DECIMAL(38,10) END) ELSE (CASE WHEN (s.deduction_amount IS NULL OR trim(s.deduction_amount) = '' OR lower(trim(s.deduction_amount)) IN ('nan','none','null')) THEN 0::DECIMAL(38,10) WHEN regexp_full_match((CASE WHEN trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')) END), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST((CASE WHEN trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(s.deduction_amount, '$', ''), ',', ''), '%', '')) END) AS DECIMAL(38,10)) ELSE 0::DECIMAL(38,10) END) END AS val
   FROM src_deductions s
   LEFT JOIN (SELECT sname AS k, arg_max(item, row_no) AS v FROM (SELECT trim(source_name) AS sname, trim(target_name) AS item, row_no FROM mapping_sheets
          WHERE sheet = 'deduction_xwalk' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null')) AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null'))) x GROUP BY 1) e1 ON e1.k = trim(s.deduction_description)
   LEFT JOIN (SELECT lower(sname) AS k, arg_max(item, row_no) AS v FROM (SELECT trim(source_name) AS sname, trim(target_name) AS item, row_no FROM mapping_sheets
          WHERE sheet = 'deduction_xwalk' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null')) AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null'))) x GROUP BY 1) e2 ON e2.k = lower(trim(s.deduction_description))
   LEFT JOIN (SELECT sname AS k, arg_max(item, row_no) AS v FROM (SELECT trim(source_name) AS sname, trim(target_name) AS item, row_no FROM mapping_sheets
          WHERE sheet = 'deduction_xwalk' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null')) AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null'))) x GROUP BY 1) e3 ON e3.k = trim(s.deduction_code)
   LEFT JOIN (SELECT lower(sname) AS k, arg_max(item, row_no) AS v FROM (SELECT trim(source_name) AS sname, trim(target_name) AS item, row_no FROM mapping_sheets
          WHERE sheet = 'deduction_xwalk' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null')) AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null'))) x GROUP BY 1) e4 ON e4.k = lower(trim(s.deduction_code))) m WHERE xitem IS NOT NULL
  UNION ALL
  SELECT lower(CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END), false, true FROM tgt_deductions
) p WHERE entity IS NOT NULL GROUP BY entity
