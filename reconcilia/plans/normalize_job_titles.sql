-- Folded job titles with whole-value synonyms.
SELECT 'src_positions' AS table_name, row_no, CASE (CASE WHEN (job_title_description IS NULL OR trim(job_title_description) = '' OR lower(trim(job_title_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(job_title_description, '\s+', ' ', 'g'))) END) WHEN 'admin' THEN 'administrator' WHEN 'management' THEN 'manager' WHEN 'dsp owner' THEN 'owner' ELSE (CASE WHEN (job_title_description IS NULL OR trim(job_title_description) = '' OR lower(trim(job_title_description)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(job_title_description, '\s+', ' ', 'g'))) END) END AS title FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE (CASE WHEN (job_title IS NULL OR trim(job_title) = '' OR lower(trim(job_title)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(job_title, '\s+', ' ', 'g'))) END) WHEN 'admin' THEN 'administrator' WHEN 'management' THEN 'manager' WHEN 'dsp owner' THEN 'owner' ELSE (CASE WHEN (job_title IS NULL OR trim(job_title) = '' OR lower(trim(job_title)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(job_title, '\s+', ' ', 'g'))) END) END AS title FROM tgt_census
