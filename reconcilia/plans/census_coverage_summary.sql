-- How source and target employee populations and mapped census fields overlap.
WITH ents AS (
  SELECT entity, bool_or(side = 's') AS s, bool_or(side = 't') AS t FROM (
    SELECT CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, 's' AS side FROM src_positions
    UNION ALL SELECT CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END, 't' FROM tgt_census) x
  WHERE entity IS NOT NULL GROUP BY entity),
fields AS (
  SELECT * FROM (SELECT sheet, row_no, row_number() OVER (PARTITION BY trim(target_name) ORDER BY row_no) AS rn
    FROM mapping_sheets WHERE sheet = 'census' AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null')) AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null'))
      AND lower(trim(target_name)) <> 'employee id') f WHERE rn = 1)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'source_entities' AS metric, count(*) FILTER (WHERE s) AS value FROM ents
  UNION ALL SELECT 'target_entities', count(*) FILTER (WHERE t) FROM ents
  UNION ALL SELECT 'both', count(*) FILTER (WHERE s AND t) FROM ents
  UNION ALL SELECT 'source_only', count(*) FILTER (WHERE s AND NOT t) FROM ents
  UNION ALL SELECT 'target_only', count(*) FILTER (WHERE t AND NOT s) FROM ents
  UNION ALL SELECT 'source_blank_keys', count(*) FROM src_positions WHERE CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END IS NULL
  UNION ALL SELECT 'target_blank_keys', count(*) FROM tgt_census WHERE CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END IS NULL
  UNION ALL SELECT 'fields', (SELECT count(*) FROM fields)
  UNION ALL SELECT 'comparisons', (SELECT count(*) FROM fields) * (SELECT count(*) FROM ents)
) m
