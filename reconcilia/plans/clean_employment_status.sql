-- Employment statuses with leave and activated as active.
SELECT 'src_positions' AS table_name, row_no, CASE WHEN contains((CASE WHEN (position_status IS NULL OR trim(position_status) = '' OR lower(trim(position_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(position_status, '\s+', ' ', 'g'))) END), 'on leave') OR (CASE WHEN (position_status IS NULL OR trim(position_status) = '' OR lower(trim(position_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(position_status, '\s+', ' ', 'g'))) END) = 'activated' THEN 'active' ELSE (CASE WHEN (position_status IS NULL OR trim(position_status) = '' OR lower(trim(position_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(position_status, '\s+', ' ', 'g'))) END) END AS status FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE WHEN contains((CASE WHEN (employment_status IS NULL OR trim(employment_status) = '' OR lower(trim(employment_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(employment_status, '\s+', ' ', 'g'))) END), 'on leave') OR (CASE WHEN (employment_status IS NULL OR trim(employment_status) = '' OR lower(trim(employment_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(employment_status, '\s+', ' ', 'g'))) END) = 'activated' THEN 'active' ELSE (CASE WHEN (employment_status IS NULL OR trim(employment_status) = '' OR lower(trim(employment_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(employment_status, '\s+', ' ', 'g'))) END) END AS status FROM tgt_census
UNION ALL
SELECT 'src_tax_setup' AS table_name, row_no, CASE WHEN contains((CASE WHEN (employee_status IS NULL OR trim(employee_status) = '' OR lower(trim(employee_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(employee_status, '\s+', ' ', 'g'))) END), 'on leave') OR (CASE WHEN (employee_status IS NULL OR trim(employee_status) = '' OR lower(trim(employee_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(employee_status, '\s+', ' ', 'g'))) END) = 'activated' THEN 'active' ELSE (CASE WHEN (employee_status IS NULL OR trim(employee_status) = '' OR lower(trim(employee_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(employee_status, '\s+', ' ', 'g'))) END) END AS status FROM src_tax_setup
