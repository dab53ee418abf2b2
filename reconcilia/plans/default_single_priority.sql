-- An employee's only target account gets priority 1 when its priority is blank.
SELECT row_no, entity,
  CASE WHEN n = 1 AND (priority IS NULL OR trim(priority) = '' OR lower(trim(priority)) IN ('nan','none','null')) THEN '1' WHEN (priority IS NULL OR trim(priority) = '' OR lower(trim(priority)) IN ('nan','none','null')) THEN NULL ELSE trim(priority) END AS priority,
  (n = 1 AND (priority IS NULL OR trim(priority) = '' OR lower(trim(priority)) IN ('nan','none','null'))) AS defaulted
FROM (SELECT *, count(*) OVER (PARTITION BY entity) AS n FROM (SELECT *, CASE WHEN employee_id IS NULL OR trim(replace(employee_id, chr(160), ' ')) = '' OR lower(trim(replace(employee_id, chr(160), ' '))) IN ('nan','none','null') THEN NULL ELSE regexp_replace(trim(replace(employee_id, chr(160), ' ')), '^([0-9]+)\.0+$', '\1') END AS entity FROM tgt_deposit_contacts WHERE (NOT (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR NOT (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR NOT (account_type IS NULL OR trim(account_type) = '' OR lower(trim(account_type)) IN ('nan','none','null')) OR NOT (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) OR NOT (paycheck_percentage IS NULL OR trim(paycheck_percentage) = '' OR lower(trim(paycheck_percentage)) IN ('nan','none','null')) OR NOT (paycheck_amount IS NULL OR trim(paycheck_amount) = '' OR lower(trim(paycheck_amount)) IN ('nan','none','null')) OR NOT (priority IS NULL OR trim(priority) = '' OR lower(trim(priority)) IN ('nan','none','null')))) p WHERE entity IS NOT NULL) x
