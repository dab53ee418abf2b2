-- uses: extract_filing_codes
-- Target filing-status codes decoded through the code dictionary.
SELECT w.row_no, trim(w.withholding_field_value) AS code, c.label, c.label IS NOT NULL AS known,
       COALESCE(c.label, trim(w.withholding_field_value)) AS decoded
FROM tgt_withholding w LEFT JOIN extract_filing_codes c ON c.code = trim(w.withholding_field_value)
WHERE upper(w.withholding_field_key) LIKE '%FILING_STATUS%'
  AND NOT (w.withholding_field_value IS NULL OR trim(w.withholding_field_value) = ''
           OR lower(trim(w.withholding_field_value)) IN ('nan','none','null'))
