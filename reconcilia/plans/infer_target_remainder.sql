-- Target deposit accounts with the remainder account inferred.
WITH p AS (SELECT row_no, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, paycheck_distribution, paycheck_amount,
                  (CASE WHEN (paycheck_percentage IS NULL OR trim(paycheck_percentage) = '' OR lower(trim(paycheck_percentage)) IN ('nan','none','null')) THEN NULL WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) WHEN abs((CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END)) > 0 AND abs((CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END)) <= 1 THEN CAST((CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) * 100 AS DECIMAL(38,6)) ELSE (CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) END) AS pct, ((paycheck_amount IS NULL OR trim(paycheck_amount) = '' OR lower(trim(paycheck_amount)) IN ('nan','none','null')) OR trim(paycheck_amount) IN ('$', '%')) AND ((paycheck_percentage IS NULL OR trim(paycheck_percentage) = '' OR lower(trim(paycheck_percentage)) IN ('nan','none','null')) OR trim(paycheck_percentage) IN ('$', '%')) AS lacks
           FROM tgt_deposit_contacts WHERE (NOT (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR NOT (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR NOT (account_type IS NULL OR trim(account_type) = '' OR lower(trim(account_type)) IN ('nan','none','null')) OR NOT (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) OR NOT (paycheck_percentage IS NULL OR trim(paycheck_percentage) = '' OR lower(trim(paycheck_percentage)) IN ('nan','none','null')) OR NOT (paycheck_amount IS NULL OR trim(paycheck_amount) = '' OR lower(trim(paycheck_amount)) IN ('nan','none','null')) OR NOT (priority IS NULL OR trim(priority) = '' OR lower(trim(priority)) IN ('nan','none','null')))),
e AS (SELECT entity, count(*) AS n, count(*) FILTER (WHERE lacks) AS k, sum(pct) FILTER (WHERE NOT lacks) AS s
      FROM p WHERE entity IS NOT NULL GROUP BY entity)
SELECT p.row_no, p.entity,
  CASE WHEN n >= 2 AND k = 1 AND lacks THEN 'Percentage' ELSE trim(paycheck_distribution) END AS distribution,
  CAST(CASE WHEN n >= 2 AND k = 1 AND lacks THEN CASE WHEN COALESCE(s, 0) <= 0 THEN 100 ELSE greatest(0, 100 - s) END
            ELSE pct END AS DECIMAL(38,4)) AS percent,
  CAST((CASE WHEN NOT (paycheck_amount IS NULL OR trim(paycheck_amount) = '' OR lower(trim(paycheck_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(paycheck_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(paycheck_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS DECIMAL(38,4)) AS amount,
  (n >= 2 AND k = 1 AND lacks) AS inferred
FROM p JOIN e ON p.entity = e.entity
