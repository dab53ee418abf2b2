-- uses: best_position_record
-- Employment status per employee with the active, terminated and leave rules.
WITH s AS (SELECT b.entity, p.position_status AS sv FROM best_position_record b
           JOIN (SELECT CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, row_no, position_status FROM src_positions) p
             ON p.entity = b.entity AND p.row_no = b.row_no),
t AS (SELECT entity, arg_min_null(employment_status, row_no) AS tv
      FROM (SELECT CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, row_no, employment_status FROM tgt_census) c
      WHERE entity IS NOT NULL GROUP BY entity),
j AS (SELECT COALESCE(s.entity, t.entity) AS entity, s.sv, t.tv, s.entity IS NOT NULL AS in_s, t.entity IS NOT NULL AS in_t,
             (CASE WHEN (s.sv IS NULL OR trim(s.sv) = '' OR lower(trim(s.sv)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(s.sv, '\s+', ' ', 'g'))) END) AS a, (CASE WHEN (t.tv IS NULL OR trim(t.tv) = '' OR lower(trim(t.tv)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(t.tv, '\s+', ' ', 'g'))) END) AS b
      FROM s FULL OUTER JOIN t ON s.entity = t.entity)
SELECT entity, sv AS source_value, tv AS target_value,
  CASE WHEN NOT in_s THEN 'ENTITY_MISSING_SOURCE'
       WHEN NOT in_t THEN 'ENTITY_MISSING_TARGET'
       WHEN a IS NULL AND b IS NULL THEN 'MATCH'
       WHEN a IS NULL THEN 'VALUE_MISSING_SOURCE'
       WHEN a = b OR (starts_with(b, 'active') AND contains(a, 'leave'))
            OR (starts_with(b, 'terminated') AND (contains(a, 'deceased') OR contains(a, 'terminated') OR contains(a, 'retired')))
            THEN 'MATCH'
       WHEN starts_with(b, 'active') THEN 'ACTIVE_IN_TARGET'
       WHEN starts_with(b, 'terminated') THEN 'TERMINATED_IN_TARGET'
       WHEN b IS NULL THEN CASE WHEN contains(a, 'terminated') OR contains(a, 'retired') OR contains(a, 'deceased')
                                THEN 'TERMINATED_IN_SOURCE' ELSE 'ACTIVE_IN_SOURCE' END
       ELSE 'MISMATCH' END AS status
FROM j
