-- Every export row's raw employee id and cleaned join key.
SELECT 'src_positions' AS table_name, row_no, associate_id AS raw_id, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_positions
UNION ALL
SELECT 'tgt_census' AS table_name, row_no, employee_id AS raw_id, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_census
UNION ALL
SELECT 'src_deductions' AS table_name, row_no, associate_id AS raw_id, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_deductions
UNION ALL
SELECT 'tgt_deductions' AS table_name, row_no, employee_id AS raw_id, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_deductions
UNION ALL
SELECT 'src_pay_history' AS table_name, row_no, associate_id AS raw_id, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_pay_history
UNION ALL
SELECT 'tgt_pay_history' AS table_name, row_no, employee_id AS raw_id, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_pay_history
UNION ALL
SELECT 'src_deposits' AS table_name, row_no, associate_id AS raw_id, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_deposits
UNION ALL
SELECT 'src_contacts' AS table_name, row_no, associate_id AS raw_id, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_contacts
UNION ALL
SELECT 'tgt_deposit_contacts' AS table_name, row_no, employee_id AS raw_id, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_deposit_contacts
UNION ALL
SELECT 'src_tax_setup' AS table_name, row_no, associate_id AS raw_id, CASE WHEN associate_id IS NULL OR trim(replace(associate_id, chr(160), ' ')) = '' OR lower(trim(replace(associate_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(associate_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM src_tax_setup
UNION ALL
SELECT 'tgt_withholding' AS table_name, row_no, employee_id AS raw_id, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_withholding
