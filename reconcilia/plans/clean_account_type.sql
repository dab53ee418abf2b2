-- Account types without coded prefixes.
SELECT 'src_deposits' AS table_name, row_no, CASE WHEN (account_type IS NULL OR trim(account_type) = '' OR lower(trim(account_type)) IN ('nan','none','null')) THEN NULL ELSE trim(regexp_replace(lower(trim(account_type)), '^(ck|sv)[0-9]+ *- *', '')) END AS account_type FROM src_deposits
UNION ALL
SELECT 'tgt_deposit_contacts' AS table_name, row_no, CASE WHEN (account_type IS NULL OR trim(account_type) = '' OR lower(trim(account_type)) IN ('nan','none','null')) THEN NULL ELSE trim(regexp_replace(lower(trim(account_type)), '^(ck|sv)[0-9]+ *- *', '')) END AS account_type FROM tgt_deposit_contacts
