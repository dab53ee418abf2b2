-- Census date cells as ISO dates, or the trimmed text.
SELECT table_name, row_no, column_name, raw_value,
       COALESCE(strftime((CASE WHEN (raw_value IS NULL OR trim(raw_value) = '' OR lower(trim(raw_value)) IN ('nan','none','null')) THEN NULL ELSE COALESCE(CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%Y-%m-%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%m/%d/%Y') END, CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%m-%d-%Y') END, CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%Y/%m/%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{8}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%Y%m%d') END, CASE WHEN regexp_full_match(regexp_extract(trim(raw_value), '^(\d{1,2}-[A-Za-z]{3}-\d{4})([ T]|$)', 1), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(regexp_extract(trim(raw_value), '^(\d{1,2}-[A-Za-z]{3}-\d{4})([ T]|$)', 1), '%d-%b-%Y') END, CASE WHEN regexp_full_match(regexp_replace(regexp_extract(trim(raw_value), '^([A-Za-z]{3} [0-9]{1,2}, [0-9]{4})([ T]|$)', 1), ', ', ' '), '[A-Za-z]{3} \d{1,2} \d{4}') THEN try_strptime(regexp_replace(regexp_extract(trim(raw_value), '^([A-Za-z]{3} [0-9]{1,2}, [0-9]{4})([ T]|$)', 1), ', ', ' '), '%b %d %Y') END) END), '%Y-%m-%d'), trim(raw_value)) AS clean,
       (CASE WHEN (raw_value IS NULL OR trim(raw_value) = '' OR lower(trim(raw_value)) IN ('nan','none','null')) THEN NULL ELSE COALESCE(CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%Y-%m-%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%m/%d/%Y') END, CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%m-%d-%Y') END, CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%Y/%m/%d') END, CASE WHEN regexp_full_match(regexp_replace(trim(raw_value), '[ T].*$', ''), '\d{8}') THEN try_strptime(regexp_replace(trim(raw_value), '[ T].*$', ''), '%Y%m%d') END, CASE WHEN regexp_full_match(regexp_extract(trim(raw_value), '^(\d{1,2}-[A-Za-z]{3}-\d{4})([ T]|$)', 1), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(regexp_extract(trim(raw_value), '^(\d{1,2}-[A-Za-z]{3}-\d{4})([ T]|$)', 1), '%d-%b-%Y') END, CASE WHEN regexp_full_match(regexp_replace(regexp_extract(trim(raw_value), '^([A-Za-z]{3} [0-9]{1,2}, [0-9]{4})([ T]|$)', 1), ', ', ' '), '[A-Za-z]{3} \d{1,2} \d{4}') THEN try_strptime(regexp_replace(regexp_extract(trim(raw_value), '^([A-Za-z]{3} [0-9]{1,2}, [0-9]{4})([ T]|$)', 1), ', ', ' '), '%b %d %Y') END) END) IS NOT NULL AS parsed
FROM (
  SELECT 'src_positions' AS table_name, row_no, 'position_start_date' AS column_name, position_start_date AS raw_value FROM src_positions WHERE NOT (position_start_date IS NULL OR trim(position_start_date) = '' OR lower(trim(position_start_date)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'src_positions' AS table_name, row_no, 'termination_date' AS column_name, termination_date AS raw_value FROM src_positions WHERE NOT (termination_date IS NULL OR trim(termination_date) = '' OR lower(trim(termination_date)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'src_positions' AS table_name, row_no, 'birth_date' AS column_name, birth_date AS raw_value FROM src_positions WHERE NOT (birth_date IS NULL OR trim(birth_date) = '' OR lower(trim(birth_date)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'src_positions' AS table_name, row_no, 'hire_date' AS column_name, hire_date AS raw_value FROM src_positions WHERE NOT (hire_date IS NULL OR trim(hire_date) = '' OR lower(trim(hire_date)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'tgt_census' AS table_name, row_no, 'date_of_birth' AS column_name, date_of_birth AS raw_value FROM tgt_census WHERE NOT (date_of_birth IS NULL OR trim(date_of_birth) = '' OR lower(trim(date_of_birth)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'tgt_census' AS table_name, row_no, 'hire_date' AS column_name, hire_date AS raw_value FROM tgt_census WHERE NOT (hire_date IS NULL OR trim(hire_date) = '' OR lower(trim(hire_date)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'tgt_census' AS table_name, row_no, 'termination_date' AS column_name, termination_date AS raw_value FROM tgt_census WHERE NOT (termination_date IS NULL OR trim(termination_date) = '' OR lower(trim(termination_date)) IN ('nan','none','null'))
) c
