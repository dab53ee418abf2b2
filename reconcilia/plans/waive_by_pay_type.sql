-- uses: attach_census_context
-- Pay fields waived per employee because they do not fit the pay type.
WITH both_ AS (SELECT s.entity FROM (SELECT entity, arg_min_null(row_no, row_no) AS row_no FROM (SELECT *, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_positions) c WHERE entity IS NOT NULL GROUP BY entity) s JOIN (SELECT entity, arg_min_null(annual_salary, row_no) AS annual_salary, arg_min_null(hourly_pay_rate, row_no) AS hourly_pay_rate, arg_min_null(working_hours_per_week, row_no) AS working_hours_per_week FROM (SELECT *, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_census) c WHERE entity IS NOT NULL GROUP BY entity) t ON s.entity = t.entity),
t AS (SELECT entity, arg_min_null(annual_salary, row_no) AS annual_salary, arg_min_null(hourly_pay_rate, row_no) AS hourly_pay_rate, arg_min_null(working_hours_per_week, row_no) AS working_hours_per_week FROM (SELECT *, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_census) c WHERE entity IS NOT NULL GROUP BY entity),
c AS (SELECT entity, (CASE WHEN contains((CASE WHEN (pay_type_ranked IS NULL OR trim(pay_type_ranked) = '' OR lower(trim(pay_type_ranked)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type_ranked, '\s+', ' ', 'g'))) END), 'hour') THEN 'hourly' WHEN contains((CASE WHEN (pay_type_ranked IS NULL OR trim(pay_type_ranked) = '' OR lower(trim(pay_type_ranked)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type_ranked, '\s+', ' ', 'g'))) END), 'salary') OR contains((CASE WHEN (pay_type_ranked IS NULL OR trim(pay_type_ranked) = '' OR lower(trim(pay_type_ranked)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type_ranked, '\s+', ' ', 'g'))) END), 'salaried') THEN 'salaried' END) AS bucket, (CASE WHEN contains((CASE WHEN (pay_type_first IS NULL OR trim(pay_type_first) = '' OR lower(trim(pay_type_first)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type_first, '\s+', ' ', 'g'))) END), 'hour') THEN 'hourly' WHEN contains((CASE WHEN (pay_type_first IS NULL OR trim(pay_type_first) = '' OR lower(trim(pay_type_first)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type_first, '\s+', ' ', 'g'))) END), 'salar') THEN 'salaried' ELSE (CASE WHEN (pay_type_first IS NULL OR trim(pay_type_first) = '' OR lower(trim(pay_type_first)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type_first, '\s+', ' ', 'g'))) END) END) AS canon FROM attach_census_context)
SELECT b.entity, f.field,
  COALESCE(CASE f.field WHEN 'annual_salary' THEN c.bucket = 'hourly' AND (t.annual_salary IS NULL OR trim(t.annual_salary) = '' OR lower(trim(t.annual_salary)) IN ('nan','none','null'))
                        WHEN 'Hourly Pay Rate' THEN c.bucket = 'salaried' AND (t.hourly_pay_rate IS NULL OR trim(t.hourly_pay_rate) = '' OR lower(trim(t.hourly_pay_rate)) IN ('nan','none','null'))
                        ELSE false END, false) AS waived_ranked,
  COALESCE(CASE f.field WHEN 'annual_salary' THEN c.canon = 'hourly' ELSE c.canon = 'salaried' END, false) AS waived_first
FROM both_ b JOIN t ON t.entity = b.entity JOIN c ON c.entity = b.entity
CROSS JOIN (VALUES ('annual_salary'), ('Hourly Pay Rate'), ('Working Hours per Week')) AS f(field)
