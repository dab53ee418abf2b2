-- Yes/no style withholding values as booleans in both token sets.
SELECT row_no,
  CASE WHEN lower(trim(withholding_field_value)) IN ('yes','y','true','t','1') THEN true
       WHEN lower(trim(withholding_field_value)) IN ('no','n','false','f','0') THEN false END AS bool_typed,
  CASE WHEN lower(trim(withholding_field_value)) IN ('yes','y','true','t','1','on') THEN true
       WHEN lower(trim(withholding_field_value)) IN ('no','n','false','f','0','off') THEN false END AS bool_exceptions
FROM tgt_withholding
