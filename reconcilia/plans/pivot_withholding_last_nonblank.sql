-- Last non-blank value per employee and withholding key.
SELECT entity,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'FIT_FILING_STATUS' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS FIT_FILING_STATUS,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'FIT_ADDL_WITHHOLDING_PER_PAY_PERIOD' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS FIT_ADDL_WITHHOLDING_PER_PAY_PERIOD,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'FIT_EXEMPT' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS FIT_EXEMPT,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'FIT_MULTIPLE_JOBS' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS FIT_MULTIPLE_JOBS,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'FIT_DEPENDENTS_CREDIT' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS FIT_DEPENDENTS_CREDIT,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'FIT_OTHER_INCOME' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS FIT_OTHER_INCOME,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'FIT_DEDUCTIONS' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS FIT_DEDUCTIONS,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'FIT_TOTAL_ALLOWANCES' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS FIT_TOTAL_ALLOWANCES,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'SIT_FILING_STATUS' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS SIT_FILING_STATUS,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'SIT_ADDL_WITHHOLDING' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS SIT_ADDL_WITHHOLDING,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'SIT_EXEMPT' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS SIT_EXEMPT,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'SIT_TOTAL_ALLOWANCES' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS SIT_TOTAL_ALLOWANCES,
  arg_max(withholding_field_value, row_no) FILTER (WHERE withholding_field_key = 'SIT_NON_RESIDENT_CERTIFICATE' AND NOT (withholding_field_value IS NULL OR trim(withholding_field_value) = '' OR lower(trim(withholding_field_value)) IN ('nan','none','null'))) AS SIT_NON_RESIDENT_CERTIFICATE
FROM (SELECT *, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_withholding) w WHERE entity IS NOT NULL GROUP BY entity
