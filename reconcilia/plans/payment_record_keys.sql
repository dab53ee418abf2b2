-- Record key of every deposit account on both sides.
SELECT * FROM (
  SELECT 'source' AS side, row_no, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, CASE WHEN ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN 'BANK' ELSE 'NOBANK' END AS key_kind, CASE WHEN ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) END AS routing, CASE WHEN ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) END AS account, CASE WHEN NOT ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN (contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'flat') AND contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'dollar')) OR contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'amount') THEN 'amount' WHEN contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), '%') OR contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'percent') OR contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'age') THEN 'percentage' WHEN contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'partial') THEN 'amount' WHEN contains((CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END), 'full') THEN 'percentage' ELSE (CASE WHEN (deposit_type IS NULL OR trim(deposit_type) = '' OR lower(trim(deposit_type)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(deposit_type, '\s+', ' ', 'g'))) END) END) END AS distribution, CAST(CASE WHEN NOT ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN NOT (deposit_amount IS NULL OR trim(deposit_amount) = '' OR lower(trim(deposit_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(deposit_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(deposit_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END AS DECIMAL(38,4)) AS amount, CAST(CASE WHEN NOT ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN (deposit_percent IS NULL OR trim(deposit_percent) = '' OR lower(trim(deposit_percent)) IN ('nan','none','null')) THEN NULL WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) WHEN abs((CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END)) > 0 AND abs((CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END)) <= 1 THEN CAST((CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) * 100 AS DECIMAL(38,6)) ELSE (CASE WHEN contains(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(deposit_percent, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(deposit_percent, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) END) END AS DECIMAL(38,4)) AS percent FROM src_deposits 
  UNION ALL
  SELECT 'target' AS side, row_no, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity, CASE WHEN ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN 'BANK' ELSE 'NOBANK' END AS key_kind, CASE WHEN ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) END AS routing, CASE WHEN ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) END AS account, CASE WHEN NOT ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN (contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'flat') AND contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'dollar')) OR contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'amount') THEN 'amount' WHEN contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), '%') OR contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'percent') OR contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'age') THEN 'percentage' WHEN contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'partial') THEN 'amount' WHEN contains((CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END), 'full') THEN 'percentage' ELSE (CASE WHEN (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) THEN NULL ELSE lower(trim(regexp_replace(paycheck_distribution, '\s+', ' ', 'g'))) END) END) END AS distribution, CAST(CASE WHEN NOT ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN NOT (paycheck_amount IS NULL OR trim(paycheck_amount) = '' OR lower(trim(paycheck_amount)) IN ('nan','none','null')) AND regexp_full_match(trim(replace(replace(paycheck_amount, '$', ''), ',', '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(replace(replace(paycheck_amount, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END AS DECIMAL(38,4)) AS amount, CAST(CASE WHEN NOT ((CASE WHEN length((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END)) < 9 THEN lpad((CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END), 9, '0') ELSE (CASE WHEN (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(routing_number), '\.0$', ''), '[^0-9]', '', 'g') END) END) IS NOT NULL OR (CASE WHEN (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') = '' THEN NULL ELSE regexp_replace(regexp_replace(trim(account_number), '\.0$', ''), '[^0-9]', '', 'g') END) IS NOT NULL) THEN (CASE WHEN (paycheck_percentage IS NULL OR trim(paycheck_percentage) = '' OR lower(trim(paycheck_percentage)) IN ('nan','none','null')) THEN NULL WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) WHEN abs((CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END)) > 0 AND abs((CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END)) <= 1 THEN CAST((CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) * 100 AS DECIMAL(38,6)) ELSE (CASE WHEN contains(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%') THEN (CASE WHEN regexp_full_match(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(split_part(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '%', 1)) AS DECIMAL(38,6)) END) ELSE (CASE WHEN regexp_full_match(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(paycheck_percentage, '$', ''), ',', '')) AS DECIMAL(38,6)) END) END) END) END AS DECIMAL(38,4)) AS percent FROM tgt_deposit_contacts WHERE NOT (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR NOT (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR NOT (account_type IS NULL OR trim(account_type) = '' OR lower(trim(account_type)) IN ('nan','none','null')) OR NOT (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) OR NOT (paycheck_percentage IS NULL OR trim(paycheck_percentage) = '' OR lower(trim(paycheck_percentage)) IN ('nan','none','null')) OR NOT (paycheck_amount IS NULL OR trim(paycheck_amount) = '' OR lower(trim(paycheck_amount)) IN ('nan','none','null')) OR NOT (priority IS NULL OR trim(priority) = '' OR lower(trim(priority)) IN ('nan','none','null'))
) k WHERE entity IS NOT NULL
