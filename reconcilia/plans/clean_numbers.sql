-- Salary, rate and hours cells as numbers, or folded text.
SELECT table_name, row_no, column_name, raw_value, (CASE WHEN NOT (raw_value IS NULL OR trim(raw_value) = '' OR lower(trim(raw_value)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(raw_value, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(raw_value, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS number,
       CASE WHEN (CASE WHEN NOT (raw_value IS NULL OR trim(raw_value) = '' OR lower(trim(raw_value)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(raw_value, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(raw_value, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NULL THEN (CASE WHEN (raw_value IS NULL OR trim(raw_value) = '' OR lower(trim(raw_value)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(raw_value, '\s+', ' ', 'g'))) END) END AS text
FROM (
  SELECT 'src_positions' AS table_name, row_no, 'annual_salary' AS column_name, annual_salary AS raw_value FROM src_positions WHERE NOT (annual_salary IS NULL OR trim(annual_salary) = '' OR lower(trim(annual_salary)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'src_positions' AS table_name, row_no, 'regular_pay_rate_amount' AS column_name, regular_pay_rate_amount AS raw_value FROM src_positions WHERE NOT (regular_pay_rate_amount IS NULL OR trim(regular_pay_rate_amount) = '' OR lower(trim(regular_pay_rate_amount)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'src_positions' AS table_name, row_no, 'standard_hours' AS column_name, standard_hours AS raw_value FROM src_positions WHERE NOT (standard_hours IS NULL OR trim(standard_hours) = '' OR lower(trim(standard_hours)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'tgt_census' AS table_name, row_no, 'annual_salary' AS column_name, annual_salary AS raw_value FROM tgt_census WHERE NOT (annual_salary IS NULL OR trim(annual_salary) = '' OR lower(trim(annual_salary)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'tgt_census' AS table_name, row_no, 'hourly_pay_rate' AS column_name, hourly_pay_rate AS raw_value FROM tgt_census WHERE NOT (hourly_pay_rate IS NULL OR trim(hourly_pay_rate) = '' OR lower(trim(hourly_pay_rate)) IN ('nan','none','null'))
  UNION ALL
  SELECT 'tgt_census' AS table_name, row_no, 'working_hours_per_week' AS column_name, working_hours_per_week AS raw_value FROM tgt_census WHERE NOT (working_hours_per_week IS NULL OR trim(working_hours_per_week) = '' OR lower(trim(working_hours_per_week)) IN ('nan','none','null'))
) c
