-- uses: expand_census_fields
-- General status chain over expanded census cells, comparing folded text.
SELECT entity, field, source_value, target_value,
  CASE WHEN NOT in_source THEN 'ENTITY_MISSING_SOURCE' WHEN NOT in_target THEN 'ENTITY_MISSING_TARGET'
       WHEN NOT source_column_present THEN 'COLUMN_MISSING_SOURCE' WHEN NOT target_column_present THEN 'COLUMN_MISSING_TARGET'
       WHEN COALESCE(CASE WHEN (source_value IS NULL OR trim(source_value) = '' OR lower(trim(source_value)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(source_value, '\s+', ' ', 'g'))) END, '') = COALESCE(CASE WHEN (target_value IS NULL OR trim(target_value) = '' OR lower(trim(target_value)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(target_value, '\s+', ' ', 'g'))) END, '') THEN 'MATCH'
       WHEN COALESCE(CASE WHEN (target_value IS NULL OR trim(target_value) = '' OR lower(trim(target_value)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(target_value, '\s+', ' ', 'g'))) END, '') = '' THEN 'VALUE_MISSING_TARGET'
       WHEN COALESCE(CASE WHEN (source_value IS NULL OR trim(source_value) = '' OR lower(trim(source_value)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(source_value, '\s+', ' ', 'g'))) END, '') = '' THEN 'VALUE_MISSING_SOURCE' ELSE 'MISMATCH' END AS status
FROM expand_census_fields
