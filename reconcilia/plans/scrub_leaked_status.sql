-- Target census cells holding only an employment-status word in another field.
SELECT row_no, column_name, original_value FROM (
  UNPIVOT (SELECT * EXCLUDE (employee_id, employment_status) FROM tgt_census)
  ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE original_value) u
WHERE lower(trim(original_value)) IN ('active', 'terminated', 'retired')
