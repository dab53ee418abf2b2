-- Target deduction amounts in ledger and strict mode.
SELECT row_no,
  CAST(CASE WHEN (amount IS NULL OR trim(amount) = '' OR lower(trim(amount)) IN ('nan','none','null')) THEN 0 WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v AS DECIMAL(38,10)) END AS DECIMAL(38,4)) AS ledger_amount,
  CASE WHEN NOT (amount IS NULL OR trim(amount) = '' OR lower(trim(amount)) IN ('nan','none','null')) AND NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(amount) END AS text,
  CAST(CASE WHEN NOT (amount IS NULL OR trim(amount) = '' OR lower(trim(amount)) IN ('nan','none','null')) AND regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v AS DECIMAL(38,10)) END AS DECIMAL(38,4)) AS strict_amount
FROM (SELECT row_no, amount,
        CASE WHEN a LIKE '(%)' THEN '-' || trim(substr(a, 2, length(a) - 2)) ELSE a END AS v
      FROM (SELECT row_no, amount, trim(replace(replace(replace(COALESCE(amount, ''), '$', ''), ',', ''), '%', '')) AS a
            FROM tgt_deductions) x) y
