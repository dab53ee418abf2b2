-- Section memberships of the shared target account-and-contact sheet.
SELECT row_no, 'payment' AS section FROM tgt_deposit_contacts WHERE NOT (routing_number IS NULL OR trim(routing_number) = '' OR lower(trim(routing_number)) IN ('nan','none','null')) OR NOT (account_number IS NULL OR trim(account_number) = '' OR lower(trim(account_number)) IN ('nan','none','null')) OR NOT (account_type IS NULL OR trim(account_type) = '' OR lower(trim(account_type)) IN ('nan','none','null')) OR NOT (paycheck_distribution IS NULL OR trim(paycheck_distribution) = '' OR lower(trim(paycheck_distribution)) IN ('nan','none','null')) OR NOT (paycheck_percentage IS NULL OR trim(paycheck_percentage) = '' OR lower(trim(paycheck_percentage)) IN ('nan','none','null')) OR NOT (paycheck_amount IS NULL OR trim(paycheck_amount) = '' OR lower(trim(paycheck_amount)) IN ('nan','none','null')) OR NOT (priority IS NULL OR trim(priority) = '' OR lower(trim(priority)) IN ('nan','none','null'))
UNION ALL
SELECT row_no, 'contact' FROM tgt_deposit_contacts WHERE NOT (name IS NULL OR trim(name) = '' OR lower(trim(name)) IN ('nan','none','null')) OR NOT (relationship IS NULL OR trim(relationship) = '' OR lower(trim(relationship)) IN ('nan','none','null')) OR NOT (phone IS NULL OR trim(phone) = '' OR lower(trim(phone)) IN ('nan','none','null'))
