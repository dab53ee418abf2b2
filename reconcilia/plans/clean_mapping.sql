-- Cleaned field-mapping sheets.
SELECT sheet, row_no, t AS target_name, s AS source_name FROM (
  SELECT sheet, row_no, trim(target_name) AS t, trim(source_name) AS s,
    CASE WHEN sheet = 'withholding'
         THEN row_number() OVER (PARTITION BY sheet, trim(target_name), trim(source_name) ORDER BY row_no)
         ELSE row_number() OVER (PARTITION BY sheet, trim(target_name) ORDER BY row_no) END AS rn
  FROM mapping_sheets
  WHERE sheet IN ('census','payment','contact','withholding')
    AND NOT (target_name IS NULL OR trim(target_name) = '' OR lower(trim(target_name)) IN ('nan','none','null')) AND NOT (source_name IS NULL OR trim(source_name) = '' OR lower(trim(source_name)) IN ('nan','none','null'))
    AND NOT (sheet <> 'withholding' AND lower(trim(target_name)) = 'employee id')
) m WHERE rn = 1
