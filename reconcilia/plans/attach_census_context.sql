-- Employment status and pay type per employee under both preference orders.
WITH s AS (SELECT CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, arg_min(trim(position_status), row_no) FILTER (WHERE NOT (position_status IS NULL OR trim(position_status) = '' OR lower(trim(position_status)) IN ('nan','none','null'))) AS st, arg_min(trim(regular_pay_rate_description), row_no) FILTER (WHERE NOT (regular_pay_rate_description IS NULL OR trim(regular_pay_rate_description) = '' OR lower(trim(regular_pay_rate_description)) IN ('nan','none','null'))) AS pt
           FROM src_positions GROUP BY 1),
t AS (SELECT CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, arg_min(trim(employment_status), row_no) FILTER (WHERE NOT (employment_status IS NULL OR trim(employment_status) = '' OR lower(trim(employment_status)) IN ('nan','none','null'))) AS st, arg_min(trim(pay_type), row_no) FILTER (WHERE NOT (pay_type IS NULL OR trim(pay_type) = '' OR lower(trim(pay_type)) IN ('nan','none','null'))) AS pt
      FROM tgt_census GROUP BY 1)
SELECT COALESCE(s.entity, t.entity) AS entity, COALESCE(t.st, s.st) AS status_first,
       COALESCE(t.pt, s.pt) AS pay_type_first, t.st AS status_ranked, COALESCE(s.pt, t.pt) AS pay_type_ranked
FROM s FULL OUTER JOIN t ON s.entity = t.entity
WHERE COALESCE(s.entity, t.entity) IS NOT NULL
