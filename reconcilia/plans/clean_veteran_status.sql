-- Veteran status descriptions in canonical phrases.
SELECT 'src_positions' AS table_name, row_no, CASE WHEN contains((CASE WHEN (veteran_status_description IS NULL OR trim(veteran_status_description) = '' OR lower(trim(veteran_status_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(veteran_status_description, '\s+', ' ', 'g'))) END), 'not a protected veteran') THEN 'not a protected veteran' WHEN contains((CASE WHEN (veteran_status_description IS NULL OR trim(veteran_status_description) = '' OR lower(trim(veteran_status_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(veteran_status_description, '\s+', ' ', 'g'))) END), 'protected veteran') AND NOT contains((CASE WHEN (veteran_status_description IS NULL OR trim(veteran_status_description) = '' OR lower(trim(veteran_status_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(veteran_status_description, '\s+', ' ', 'g'))) END), 'not') THEN 'protected veteran' ELSE (CASE WHEN (veteran_status_description IS NULL OR trim(veteran_status_description) = '' OR lower(trim(veteran_status_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(veteran_status_description, '\s+', ' ', 'g'))) END) END AS status FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE WHEN contains((CASE WHEN (veteran_status IS NULL OR trim(veteran_status) = '' OR lower(trim(veteran_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(veteran_status, '\s+', ' ', 'g'))) END), 'not a protected veteran') THEN 'not a protected veteran' WHEN contains((CASE WHEN (veteran_status IS NULL OR trim(veteran_status) = '' OR lower(trim(veteran_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(veteran_status, '\s+', ' ', 'g'))) END), 'protected veteran') AND NOT contains((CASE WHEN (veteran_status IS NULL OR trim(veteran_status) = '' OR lower(trim(veteran_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(veteran_status, '\s+', ' ', 'g'))) END), 'not') THEN 'protected veteran' ELSE (CASE WHEN (veteran_status IS NULL OR trim(veteran_status) = '' OR lower(trim(veteran_status)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(veteran_status, '\s+', ' ', 'g'))) END) END AS status FROM tgt_census
