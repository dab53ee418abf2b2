-- Target deduction name of every mapped source deduction line.
SELECT row_no, item, matched_by FROM (
  SELECT s.row_no,
    COALESCE(e1.v, e2.v, e3.v, e4.v) AS item,
    CASE WHEN e1.v IS NOT NULL OR e2.v IS NOT NULL THEN 'description'
         WHEN e3.v IS NOT NULL OR e4.v IS NOT NULL THEN 'code' END AS matched_by
  FROM src_deductions s
  LEFT JOIN (SELECT trim(source_name) AS k, arg_max(trim(target_name), row_no) AS v FROM mapping_sheets
             WHERE sheet = 'deduction_xwalk' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null')) AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null')) GROUP BY 1) e1
         ON e1.k = trim(s.deduction_description)
  LEFT JOIN (SELECT lower(trim(source_name)) AS k, arg_max(trim(target_name), row_no) AS v FROM mapping_sheets
             WHERE sheet = 'deduction_xwalk' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null')) AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null')) GROUP BY 1) e2
         ON e2.k = lower(trim(s.deduction_description))
  LEFT JOIN (SELECT trim(source_name) AS k, arg_max(trim(target_name), row_no) AS v FROM mapping_sheets
             WHERE sheet = 'deduction_xwalk' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null')) AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null')) GROUP BY 1) e3
         ON e3.k = trim(s.deduction_code)
  LEFT JOIN (SELECT lower(trim(source_name)) AS k, arg_max(trim(target_name), row_no) AS v FROM mapping_sheets
             WHERE sheet = 'deduction_xwalk' AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null')) AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null')) GROUP BY 1) e4
         ON e4.k = lower(trim(s.deduction_code))
) m WHERE item IS NOT NULL
