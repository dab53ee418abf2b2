-- Middle names and initials as one letter.
SELECT 'src_positions' AS table_name, row_no, CASE WHEN (legal_middle_name IS NULL OR trim(legal_middle_name) = '' OR lower(trim(legal_middle_name)) IN ('nan','none','null')) OR regexp_extract(legal_middle_name, '[A-Za-z]') = '' THEN NULL ELSE lower(regexp_extract(legal_middle_name, '[A-Za-z]')) END AS initial FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE WHEN (middle_initial IS NULL OR trim(middle_initial) = '' OR lower(trim(middle_initial)) IN ('nan','none','null')) OR regexp_extract(middle_initial, '[A-Za-z]') = '' THEN NULL ELSE lower(regexp_extract(middle_initial, '[A-Za-z]')) END AS initial FROM tgt_census
