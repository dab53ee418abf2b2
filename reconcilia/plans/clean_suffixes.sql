-- Generation suffixes without punctuation.
SELECT 'src_positions' AS table_name, row_no, CASE WHEN (generation_suffix IS NULL OR trim(generation_suffix) = '' OR lower(trim(generation_suffix)) IN ('nan','none','null')) OR regexp_replace(lower(generation_suffix), '[^a-z0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(lower(generation_suffix), '[^a-z0-9]', '', 'g') END AS suffix FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, CASE WHEN (suffix IS NULL OR trim(suffix) = '' OR lower(trim(suffix)) IN ('nan','none','null')) OR regexp_replace(lower(suffix), '[^a-z0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(lower(suffix), '[^a-z0-9]', '', 'g') END AS suffix FROM tgt_census
