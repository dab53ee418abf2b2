-- Folded job titles and termination reasons.
SELECT 'tgt_census' AS table_name, row_no, (CASE WHEN (job_title IS NULL OR trim(job_title) = '' OR lower(trim(job_title)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(job_title, '\s+', ' ', 'g'))) END) AS title, (CASE WHEN (termination_reason IS NULL OR trim(termination_reason) = '' OR lower(trim(termination_reason)) IN ('nan','none','null')) THEN NULL WHEN length(lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')))) >= 2 AND ((lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) LIKE '"%"') OR (lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) LIKE '''%''')) THEN trim(substr(lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))), 2, length(lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')))) - 2)) ELSE lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) END) AS reason FROM tgt_census
UNION ALL
SELECT 'src_positions', row_no, (CASE WHEN (job_title_description IS NULL OR trim(job_title_description) = '' OR lower(trim(job_title_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(job_title_description, '\s+', ' ', 'g'))) END), (CASE WHEN (termination_reason_description IS NULL OR trim(termination_reason_description) = '' OR lower(trim(termination_reason_description)) IN ('nan','none','null')) THEN NULL WHEN length(lower(trim(regexp_replace(translate(termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')))) >= 2 AND ((lower(trim(regexp_replace(translate(termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) LIKE '"%"') OR (lower(trim(regexp_replace(translate(termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) LIKE '''%''')) THEN trim(substr(lower(trim(regexp_replace(translate(termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))), 2, length(lower(trim(regexp_replace(translate(termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')))) - 2)) ELSE lower(trim(regexp_replace(translate(termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) END) FROM src_positions
