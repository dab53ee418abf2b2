-- Salary, rate and hours compared strictly and with a one-cent tolerance.
WITH s AS (SELECT entity, arg_min_null(annual_salary, row_no) AS annual_salary, arg_min_null(regular_pay_rate_amount, row_no) AS regular_pay_rate_amount, arg_min_null(standard_hours, row_no) AS standard_hours FROM (SELECT *, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_positions) c WHERE entity IS NOT NULL GROUP BY entity),
t AS (SELECT entity, arg_min_null(annual_salary, row_no) AS annual_salary, arg_min_null(hourly_pay_rate, row_no) AS hourly_pay_rate, arg_min_null(working_hours_per_week, row_no) AS working_hours_per_week FROM (SELECT *, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_census) c WHERE entity IS NOT NULL GROUP BY entity)
SELECT s.entity, 'annual_salary' AS field, (CASE WHEN NOT (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS source_number, (CASE WHEN NOT (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS target_number, CASE WHEN (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) THEN true WHEN (CASE WHEN NOT (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN NOT (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL THEN abs((CASE WHEN NOT (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) - (CASE WHEN NOT (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END)) <= 0.000000001 WHEN (CASE WHEN NOT (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NULL AND (CASE WHEN NOT (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NULL AND NOT (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND NOT (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) THEN (CASE WHEN (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(s.annual_salary, '\s+', ' ', 'g'))) END) = (CASE WHEN (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(t.annual_salary, '\s+', ' ', 'g'))) END) ELSE false END AS match_strict, CASE WHEN (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) THEN true WHEN (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) OR (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) THEN false WHEN (CASE WHEN NOT (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN NOT (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL THEN ((CASE WHEN NOT (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) = (CASE WHEN NOT (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) OR abs((CASE WHEN NOT (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END) - (CASE WHEN NOT (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.annual_salary, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.annual_salary, '$', ''), ',', '')) AS DECIMAL(38,6)) END)) < 0.01) ELSE (CASE WHEN (s.annual_salary IS NULL OR trim(s.annual_salary) = '' OR lower(trim(s.annual_salary)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(s.annual_salary, '\s+', ' ', 'g'))) END) = (CASE WHEN (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(t.annual_salary, '\s+', ' ', 'g'))) END) END AS match_cent FROM s JOIN t ON s.entity = t.entity
UNION ALL
SELECT s.entity, 'hourly_pay_rate' AS field, (CASE WHEN NOT (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS source_number, (CASE WHEN NOT (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS target_number, CASE WHEN (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) THEN true WHEN (CASE WHEN NOT (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN NOT (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL THEN abs((CASE WHEN NOT (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) - (CASE WHEN NOT (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')) AS DECIMAL(38,6)) END)) <= 0.000000001 WHEN (CASE WHEN NOT (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NULL AND (CASE WHEN NOT (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NULL AND NOT (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND NOT (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) THEN (CASE WHEN (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(s.regular_pay_rate_amount, '\s+', ' ', 'g'))) END) = (CASE WHEN (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(t.hourly_pay_rate, '\s+', ' ', 'g'))) END) ELSE false END AS match_strict, CASE WHEN (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) THEN true WHEN (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) OR (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) THEN false WHEN (CASE WHEN NOT (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN NOT (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL THEN ((CASE WHEN NOT (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) = (CASE WHEN NOT (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')) AS DECIMAL(38,6)) END) OR abs((CASE WHEN NOT (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.regular_pay_rate_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) - (CASE WHEN NOT (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.hourly_pay_rate, '$', ''), ',', '')) AS DECIMAL(38,6)) END)) < 0.01) ELSE (CASE WHEN (s.regular_pay_rate_amount IS NULL OR trim(s.regular_pay_rate_amount) = '' OR lower(trim(s.regular_pay_rate_amount)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(s.regular_pay_rate_amount, '\s+', ' ', 'g'))) END) = (CASE WHEN (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(t.hourly_pay_rate, '\s+', ' ', 'g'))) END) END AS match_cent FROM s JOIN t ON s.entity = t.entity
UNION ALL
SELECT s.entity, 'working_hours_per_week' AS field, (CASE WHEN NOT (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.standard_hours, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.standard_hours, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS source_number, (CASE WHEN NOT (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS target_number, CASE WHEN (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) THEN true WHEN (CASE WHEN NOT (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.standard_hours, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.standard_hours, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN NOT (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL THEN abs((CASE WHEN NOT (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.standard_hours, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.standard_hours, '$', ''), ',', '')) AS DECIMAL(38,6)) END) - (CASE WHEN NOT (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')) AS DECIMAL(38,6)) END)) <= 0.000000001 WHEN (CASE WHEN NOT (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.standard_hours, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.standard_hours, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NULL AND (CASE WHEN NOT (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NULL AND NOT (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND NOT (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) THEN (CASE WHEN (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(s.standard_hours, '\s+', ' ', 'g'))) END) = (CASE WHEN (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(t.working_hours_per_week, '\s+', ' ', 'g'))) END) ELSE false END AS match_strict, CASE WHEN (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) THEN true WHEN (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) OR (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) THEN false WHEN (CASE WHEN NOT (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.standard_hours, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.standard_hours, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL AND (CASE WHEN NOT (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')) AS DECIMAL(38,6)) END) IS NOT NULL THEN ((CASE WHEN NOT (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.standard_hours, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.standard_hours, '$', ''), ',', '')) AS DECIMAL(38,6)) END) = (CASE WHEN NOT (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')) AS DECIMAL(38,6)) END) OR abs((CASE WHEN NOT (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(s.standard_hours, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(s.standard_hours, '$', ''), ',', '')) AS DECIMAL(38,6)) END) - (CASE WHEN NOT (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(t.working_hours_per_week, '$', ''), ',', '')) AS DECIMAL(38,6)) END)) < 0.01) ELSE (CASE WHEN (s.standard_hours IS NULL OR trim(s.standard_hours) = '' OR lower(trim(s.standard_hours)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(s.standard_hours, '\s+', ' ', 'g'))) END) = (CASE WHEN (t.working_hours_per_week IS NULL OR trim(t.working_hours_per_week) = '' OR lower(trim(t.working_hours_per_week)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(t.working_hours_per_week, '\s+', ' ', 'g'))) END) END AS match_cent FROM s JOIN t ON s.entity = t.entity
