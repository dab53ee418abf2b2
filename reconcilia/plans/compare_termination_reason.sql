-- uses: best_position_record
-- Whether termination reasons agree under both census audits' rules.
WITH s AS (SELECT b.entity, COALESCE(CASE WHEN (p.termination_reason_description IS NULL OR trim(p.termination_reason_description) = '' OR lower(trim(p.termination_reason_description)) IN ('nan','none','null')) THEN NULL WHEN length(lower(trim(regexp_replace(translate(p.termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')))) >= 2 AND ((lower(trim(regexp_replace(translate(p.termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) LIKE '"%"') OR (lower(trim(regexp_replace(translate(p.termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) LIKE '''%''')) THEN trim(substr(lower(trim(regexp_replace(translate(p.termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))), 2, length(lower(trim(regexp_replace(translate(p.termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')))) - 2)) ELSE lower(trim(regexp_replace(translate(p.termination_reason_description, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) END, '') AS sr FROM best_position_record b
           JOIN (SELECT CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, row_no, termination_reason_description FROM src_positions) p
             ON p.entity = b.entity AND p.row_no = b.row_no),
t AS (SELECT entity, COALESCE(CASE WHEN (termination_reason IS NULL OR trim(termination_reason) = '' OR lower(trim(termination_reason)) IN ('nan','none','null')) THEN NULL WHEN length(lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')))) >= 2 AND ((lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) LIKE '"%"') OR (lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) LIKE '''%''')) THEN trim(substr(lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))), 2, length(lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g')))) - 2)) ELSE lower(trim(regexp_replace(translate(termination_reason, chr(8216) || chr(8217) || chr(8220) || chr(8221), '''''""'), '\s+', ' ', 'g'))) END, '') AS tr FROM (SELECT entity, arg_min_null(termination_reason, row_no) AS termination_reason FROM (SELECT *, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_census) c WHERE entity IS NOT NULL GROUP BY entity) x)
SELECT s.entity, sr AS source_reason, tr AS target_reason,
  (sr = tr OR (tr = 'other' AND sr IN ('quit without notice', 'no reason given', 'misconduct', 'abandoned job', 'advancement (better job with higher pay)', 'no-show (never started employment)', 'performance', 'personal', 'scheduling conflicts (schedules don''t work)', 'attendance'))) AS ranked_match,
  CASE WHEN (sr = '' AND tr = '') OR tr = 'other' THEN true
       WHEN contains(sr, 'involuntary') OR contains(tr, 'involuntary') THEN contains(sr, 'involuntary') AND contains(tr, 'involuntary')
       WHEN contains(sr, 'voluntary') OR contains(tr, 'voluntary') THEN contains(sr, 'voluntary') AND contains(tr, 'voluntary')
       ELSE sr = tr END AS first_match
FROM s JOIN t ON s.entity = t.entity
