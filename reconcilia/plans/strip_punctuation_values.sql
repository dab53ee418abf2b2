-- Target withholding values as lower-case words, in an ASCII and a Unicode variant.
SELECT row_no,
  NULLIF(trim(regexp_replace(lower(withholding_field_value), '[^a-z0-9]+', ' ', 'g')), '') AS ascii_form,
  NULLIF(trim(regexp_replace(lower(withholding_field_value), '(?:[^\p{L}\p{M}\p{Nd}\p{Pc}]|_)+', ' ', 'g')), '') AS unicode_form
FROM tgt_withholding
