-- A blank withholding value takes the other side's default 0, 0.00 or No.
WITH m AS (SELECT trim(target_name) AS field_key, trim(source_name) AS sname, row_no,
                  row_number() OVER (PARTITION BY trim(target_name), trim(source_name) ORDER BY row_no) AS rn
           FROM mapping_sheets WHERE sheet = 'withholding' AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null')) AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null'))),
h AS (SELECT lower(regexp_replace(regexp_replace(replace(trim(regexp_replace(translate(regexp_replace(header, '[\r\n' || chr(160) || ']', ' ', 'g'), chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')), '*', ''), '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g')) AS nh, arg_min(column_name, header_position) AS col FROM export_headers
      WHERE table_name = 'src_tax_setup' GROUP BY 1),
present AS (SELECT DISTINCT withholding_field_key AS k FROM tgt_withholding),
fields AS (SELECT m.field_key, h.col AS source_column FROM m JOIN h ON h.nh = lower(regexp_replace(regexp_replace(replace(trim(regexp_replace(translate(regexp_replace(m.sname, '[\r\n' || chr(160) || ']', ' ', 'g'), chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')), '*', ''), '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g'))
           JOIN present p ON p.k = m.field_key WHERE m.rn = 1),
last_row AS (SELECT entity, max(row_no) AS row_no FROM (SELECT CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, row_no FROM src_tax_setup) x
             WHERE entity IS NOT NULL GROUP BY entity),
src_long AS (FROM src_tax_setup UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (row_no))))),
tgt AS (SELECT entity, withholding_field_key AS k,
               arg_max(withholding_field_value, row_no) FILTER (WHERE NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS tv
        FROM (SELECT *, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_withholding) w WHERE entity IS NOT NULL GROUP BY 1, 2),
tgt_ents AS (SELECT DISTINCT entity FROM tgt),
vals AS (
  SELECT l.entity, f.field_key, f.source_column, (CASE WHEN (u.val IS NULL OR trim(u.val) = '' OR lower(trim(u.val)) IN ('nan','none','null')) THEN NULL ELSE trim(u.val) END) AS sv, (CASE WHEN (t.tv IS NULL OR trim(t.tv) = '' OR lower(trim(t.tv)) IN ('nan','none','null')) THEN NULL ELSE trim(t.tv) END) AS tv
  FROM last_row l JOIN tgt_ents e ON e.entity = l.entity CROSS JOIN fields f
  JOIN src_long u ON u.row_no = l.row_no AND u.col = f.source_column
  LEFT JOIN tgt t ON t.entity = l.entity AND t.k = f.field_key)
SELECT entity, field_key, source_column,
       CASE WHEN sv IS NULL AND tv IN ('0', '0.00', 'No') THEN tv ELSE sv END AS defaulted_source,
       CASE WHEN tv IS NULL AND sv IN ('0', '0.00', 'No') THEN sv ELSE tv END AS defaulted_target
FROM vals
