-- Canonical text of every target withholding value by what it looks like.
WITH v AS (
  SELECT row_no, upper(withholding_field_key) AS k, trim(withholding_field_value) AS v,
         CASE WHEN regexp_full_match(trim(replace(replace(trim(withholding_field_value), '$', ''), ',', '')),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(replace(replace(trim(withholding_field_value), '$', ''), ',', '')) AS DECIMAL(38,6)) END AS n
  FROM tgt_withholding),
g AS (
  SELECT *, CAST(CASE WHEN n = floor(n) AND abs(n) >= 100
                        AND (contains(k, 'AMOUNT') OR contains(k, 'WITHHOLD') OR contains(k, 'ADD')
                             OR contains(k, 'OVERRIDE') OR contains(k, 'VALUE'))
                      THEN round(n / 100, 2) ELSE n END AS DECIMAL(38,6)) AS guess
  FROM v)
SELECT row_no,
  CASE WHEN v IS NULL OR v = '' OR lower(v) IN ('nan', 'none', 'null') THEN NULL
       WHEN lower(v) IN ('yes', 'y', 'true', 't', '1', 'on') THEN 'Yes'
       WHEN lower(v) IN ('no', 'n', 'false', 'f', '0', 'off') THEN 'No'
       WHEN n IS NOT NULL THEN
         CASE WHEN contains(k, 'AMOUNT') OR contains(k, 'WITHHOLD') OR contains(k, 'ADD') OR contains(k, 'OVERRIDE')
                   OR contains(k, 'VALUE') OR contains(k, 'PERCENT') THEN CAST(CAST(guess AS DECIMAL(38,2)) AS VARCHAR)
              WHEN guess = floor(guess) THEN CAST(CAST(guess AS DECIMAL(38,0)) AS VARCHAR)
              ELSE regexp_replace(regexp_replace(CAST(guess AS VARCHAR), '0+$', ''), '\.$', '') END
       ELSE v END AS canonical
FROM g
