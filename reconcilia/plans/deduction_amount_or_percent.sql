-- Effective value of every source deduction line.
SELECT row_no, CAST(amt AS DECIMAL(38,4)) AS amount, CAST(pct AS DECIMAL(38,4)) AS percent,
       CAST(CASE WHEN amt = 0 AND pct <> 0 THEN pct ELSE amt END AS DECIMAL(38,4)) AS value,
       (amt = 0 AND pct <> 0) AS used_percent
FROM (SELECT row_no, (CASE WHEN (deduction_amount IS NULL OR trim(deduction_amount) = '' OR lower(trim(deduction_amount)) IN ('nan','none','null')) THEN 0::DECIMAL(38,10) WHEN regexp_full_match((CASE WHEN trim(replace(replace(replace(deduction_amount, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(deduction_amount, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(deduction_amount, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(deduction_amount, '$', ''), ',', ''), '%', '')) END), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST((CASE WHEN trim(replace(replace(replace(deduction_amount, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(deduction_amount, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(deduction_amount, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(deduction_amount, '$', ''), ',', ''), '%', '')) END) AS DECIMAL(38,10)) ELSE 0::DECIMAL(38,10) END) AS amt, (CASE WHEN (deduction_pct IS NULL OR trim(deduction_pct) = '' OR lower(trim(deduction_pct)) IN ('nan','none','null')) THEN 0::DECIMAL(38,10) WHEN regexp_full_match((CASE WHEN trim(replace(replace(replace(deduction_pct, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(deduction_pct, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(deduction_pct, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(deduction_pct, '$', ''), ',', ''), '%', '')) END), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST((CASE WHEN trim(replace(replace(replace(deduction_pct, '$', ''), ',', ''), '%', '')) LIKE '(%)' THEN '-' || trim(substr(trim(replace(replace(replace(deduction_pct, '$', ''), ',', ''), '%', '')), 2, length(trim(replace(replace(replace(deduction_pct, '$', ''), ',', ''), '%', ''))) - 2)) ELSE trim(replace(replace(replace(deduction_pct, '$', ''), ',', ''), '%', '')) END) AS DECIMAL(38,10)) ELSE 0::DECIMAL(38,10) END) AS pct FROM src_deductions) s
