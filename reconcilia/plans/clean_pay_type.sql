-- Pay types in the three audit modes.
SELECT 'src_positions' AS table_name, row_no, CASE WHEN (CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END) IN ('salary', 'salaried') THEN 'salaried' WHEN (CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END) IN ('hour', 'hourly') THEN 'hourly' ELSE (CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END) END AS compare_form, CASE WHEN contains((CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END), 'hour') THEN 'hourly' WHEN contains((CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END), 'salary') OR contains((CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END), 'salaried') THEN 'salaried' END AS bucket, CASE WHEN contains((CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END), 'hour') THEN 'hourly' WHEN contains((CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END), 'salar') THEN 'salaried' ELSE (CASE WHEN (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(regular_pay_rate_description, '\s+', ' ', 'g'))) END) END AS canonical FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE WHEN (CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END) IN ('salary', 'salaried') THEN 'salaried' WHEN (CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END) IN ('hour', 'hourly') THEN 'hourly' ELSE (CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END) END AS compare_form, CASE WHEN contains((CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END), 'hour') THEN 'hourly' WHEN contains((CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END), 'salary') OR contains((CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END), 'salaried') THEN 'salaried' END AS bucket, CASE WHEN contains((CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END), 'hour') THEN 'hourly' WHEN contains((CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END), 'salar') THEN 'salaried' ELSE (CASE WHEN (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(pay_type, '\s+', ' ', 'g'))) END) END AS canonical FROM tgt_census
