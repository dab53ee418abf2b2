-- Employment types without hyphen, case or spacing variants.
SELECT 'src_positions' AS table_name, row_no, (CASE WHEN (replace(worker_category_description,'-',' ') IS NULL OR trim(replace(worker_category_description,'-',' ')) = '' OR lower(trim(replace(worker_category_description,'-',' '))) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(replace(worker_category_description,'-',' '), '\s+', ' ', 'g'))) END) AS employment_type FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, (CASE WHEN (replace(employment_type,'-',' ') IS NULL OR trim(replace(employment_type,'-',' ')) = '' OR lower(trim(replace(employment_type,'-',' '))) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(replace(employment_type,'-',' '), '\s+', ' ', 'g'))) END) AS employment_type FROM tgt_census
