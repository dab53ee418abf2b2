-- Source deposit accounts numbered 1..n per employee in the target's order.
SELECT row_no, entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY
         CASE category WHEN 'partial_amt' THEN 1 WHEN 'partial_pct' THEN 2 WHEN 'full' THEN 3 ELSE 4 END,
         prio NULLS LAST, row_no) AS INTEGER) AS priority
FROM (SELECT row_no, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, COALESCE((CASE WHEN contains(lower(trim(deposit_type)), 'partial') AND contains(lower(trim(deposit_type)), '%') THEN 'partial_pct' WHEN contains(lower(trim(deposit_type)), 'partial') THEN 'partial_amt' WHEN contains(lower(trim(deposit_type)), 'full') THEN 'full' ELSE 'other' END), 'other') AS category, (CASE WHEN NOT (priority_no IS NULL OR trim(priority_no) = '' OR lower(trim(priority_no)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(priority_no, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(priority_no, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS prio
      FROM src_deposits) d
WHERE entity IS NOT NULL
