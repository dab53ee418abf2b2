-- Distribution, percent and amount of each source deposit account.
WITH d AS (SELECT row_no, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, COALESCE((CASE WHEN contains(lower(trim(deposit_type)), 'partial') AND contains(lower(trim(deposit_type)), '%') THEN 'partial_pct' WHEN contains(lower(trim(deposit_type)), 'partial') THEN 'partial_amt' WHEN contains(lower(trim(deposit_type)), 'full') THEN 'full' ELSE 'other' END), 'other') AS category,
                  (CASE WHEN (deposit_percent IS NULL OR trim(deposit_percent) = '' OR lower(trim(deposit_percent)) IN ('nan','none','null')) THEN NULL WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) WHEN abs((CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END)) > 0 AND abs((CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END)) <= 1 THEN CAST((CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) * 100 AS DECIMAL(38,6)) ELSE (CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) END) AS pct, (CASE WHEN NOT (deposit_amount IS NULL OR trim(deposit_amount) = '' OR lower(trim(deposit_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(deposit_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(deposit_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) AS amt,
                  (deposit_percent IS NULL OR trim(deposit_percent) = '' OR lower(trim(deposit_percent)) IN ('nan','none','null')) AS pct_blank, (deposit_amount IS NULL OR trim(deposit_amount) = '' OR lower(trim(deposit_amount)) IN ('nan','none','null')) AS amt_blank
           FROM src_deposits),
e AS (SELECT entity, sum(pct) FILTER (WHERE category = 'partial_pct') AS p, bool_or(category = 'partial_pct') AS has_pct
      FROM d WHERE entity IS NOT NULL GROUP BY entity)
SELECT d.row_no, d.entity, d.category,
  CASE WHEN category IN ('partial_pct', 'full') THEN 'percentage' WHEN category = 'partial_amt' THEN 'amount'
       WHEN NOT pct_blank THEN 'percentage' WHEN NOT amt_blank THEN 'amount' END AS distribution,
  CAST(CASE WHEN category = 'partial_pct' THEN pct
            WHEN category = 'full' THEN CASE WHEN e.has_pct THEN greatest(0, 100 - COALESCE(e.p, 0)) ELSE 100 END
            WHEN category = 'other' AND NOT pct_blank THEN pct END AS DECIMAL(38,4)) AS percent,
  CAST(CASE WHEN category = 'partial_amt' THEN amt WHEN category = 'other' AND pct_blank AND NOT amt_blank THEN amt END
       AS DECIMAL(38,4)) AS amount,
  'Direct Deposit' AS method
FROM d JOIN e ON d.entity = e.entity
